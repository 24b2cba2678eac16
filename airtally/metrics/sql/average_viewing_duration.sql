WITH events AS (FROM raw_viewership_data),
$timeline
SELECT date, sum(earned) / nullif(count(DISTINCT mac), 0) AS average_viewing_duration_minutes
FROM minutes
GROUP BY date
