WITH events AS (FROM raw_viewership_data),
$timeline,
on_air AS (
    SELECT channel, datetime, program_id
    FROM watched
    WHERE program_id IS NOT NULL
    GROUP BY channel, datetime, program_id
    QUALIFY row_number() OVER (
        PARTITION BY channel, datetime ORDER BY count(*) DESC, program_id) = 1
),
marked AS (
    SELECT *,
        lag(datetime) OVER (PARTITION BY channel, program_id ORDER BY datetime)
            IS DISTINCT FROM datetime - INTERVAL 1 MINUTE AS begins
    FROM on_air
),
airings AS (
    SELECT *,
        max(datetime) FILTER (begins) OVER (PARTITION BY channel ORDER BY datetime) AS airing_start
    FROM marked
)
SELECT channel, airing_start, airings.program_id, count(DISTINCT datetime) AS airing_minutes,
    count(DISTINCT mac) AS viewers, count(*) / count(DISTINCT datetime) AS average_audience
FROM airings JOIN watched USING (channel, datetime)
GROUP BY channel, airing_start, airings.program_id
