WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, date, count(*) / 60 AS filled_hours,
    count(*) FILTER (datetime < event_minute + INTERVAL 10 MINUTE) / 60 AS fresh_hours,
    count(*) FILTER (datetime >= event_minute + INTERVAL 10 MINUTE) / count(*) AS stale_share
FROM minutes
WHERE channel IS NOT NULL
GROUP BY channel, date
