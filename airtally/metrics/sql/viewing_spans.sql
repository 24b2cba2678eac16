WITH events AS (FROM raw_viewership_data),
$timeline
SELECT mac, min(datetime) AS span_start, max(datetime) + INTERVAL 1 MINUTE AS span_end, date,
    count(*) AS span_minutes, event_minute, channel, program_id, code
FROM minutes
GROUP BY mac, date, event_minute, channel, program_id, code
