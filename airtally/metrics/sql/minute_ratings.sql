WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, date AS view_date, datetime, count(DISTINCT mac) AS unique_viewers_per_minute
FROM minutes
GROUP BY channel, date, datetime
