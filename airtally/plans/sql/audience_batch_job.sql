WITH
$event_files,
events AS (FROM file_events),
$timeline,
days AS (
    SELECT date, nullif(count(DISTINCT mac), 0) AS viewers, sum(earned) AS day_earned
    FROM minutes
    GROUP BY date
)
SELECT channel, date, sum(earned) / 60 AS total_viewership_hours,
    CASE WHEN dense_rank() OVER by_hours <= 10 THEN dense_rank() OVER by_hours END::INT AS rank,
    count(mac) AS trp, count(DISTINCT mac) / viewers AS reach,
    day_earned / viewers AS average_viewing_duration_minutes
FROM minutes JOIN days USING (date)
WHERE channel IS NOT NULL
GROUP BY channel, date, viewers, day_earned
WINDOW by_hours AS (PARTITION BY date ORDER BY sum(earned) DESC)
