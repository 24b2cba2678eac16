WITH events AS (FROM raw_viewership_data),
$timeline,
$programs
SELECT mac, event_time AS last_event_time, channel, program_id, code, program_name,
    count(*) OVER (PARTITION BY mac) AS event_count
FROM timed LEFT JOIN programs USING (program_id)
WHERE mac IS NOT NULL
QUALIFY recency = 1
