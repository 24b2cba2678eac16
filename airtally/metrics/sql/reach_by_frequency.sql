WITH events AS (FROM raw_viewership_data),
$timeline,
third_minutes AS (
    FROM watched
    QUALIFY datetime - INTERVAL 2 MINUTE
        = lag(datetime, 2) OVER (PARTITION BY mac, channel, date ORDER BY datetime)
),
frequencies AS (
    SELECT channel, mac, count(DISTINCT date)::INT AS frequency FROM third_minutes GROUP BY ALL
)
SELECT channel, frequency, count(*) AS viewers,
    (sum(count(*)) OVER (PARTITION BY channel ORDER BY frequency DESC))::BIGINT AS viewers_at_least,
    viewers_at_least / (SELECT devices FROM extent) AS effective_reach
FROM frequencies
GROUP BY channel, frequency
