WITH events AS (FROM raw_viewership_data),
$timeline,
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY mac ORDER BY event_time) AS pause
    FROM switches
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 SECOND) OVER (PARTITION BY mac ORDER BY event_time)
            AS burst
    FROM paused
)
SELECT mac, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS switches,
    arg_min(from_channel, event_time) AS left_channel,
    arg_max(to_channel, event_time) AS landed_channel
FROM numbered
GROUP BY mac, burst
HAVING count(*) >= 3
