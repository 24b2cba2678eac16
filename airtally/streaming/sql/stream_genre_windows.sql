WITH events AS (FROM raw_viewership_data),
$timeline,
$programs,
windowed AS (
    SELECT mac, genre,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM timed LEFT JOIN programs USING (program_id)
)
SELECT window_start, genre, count(*) AS event_count, count(DISTINCT mac) AS devices
FROM windowed
GROUP BY window_start, genre
