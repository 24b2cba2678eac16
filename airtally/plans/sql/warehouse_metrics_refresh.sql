WITH
$event_files,
events AS (FROM file_events),
$timeline,
days AS (
    SELECT date, nullif(count(DISTINCT mac), 0) AS viewers,
        sum(if(code IS NULL, 0, earned)) AS day_earned
    FROM minutes
    GROUP BY date
)
SELECT channel, date AS view_date, count(mac) AS trp,
    floor(100 * count(DISTINCT mac) / viewers + 0.5) / 100 AS reach,
    day_earned / viewers AS average_viewing_duration_minutes
FROM minutes JOIN days USING (date)
WHERE channel IS NOT NULL
GROUP BY channel, date, viewers, day_earned
