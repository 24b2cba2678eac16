WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, date, sum(earned) / 60 AS total_viewership_hours
FROM minutes
WHERE channel IS NOT NULL
GROUP BY channel, date
