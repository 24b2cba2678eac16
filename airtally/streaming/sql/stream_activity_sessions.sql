WITH events AS (FROM raw_viewership_data),
$timeline,
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY mac ORDER BY event_time) AS pause
    FROM timed
    WHERE mac IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 900 SECOND) OVER (PARTITION BY mac ORDER BY event_time)
            AS activity
    FROM paused
)
SELECT mac, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(DISTINCT channel) AS channels
FROM numbered
GROUP BY mac, activity
