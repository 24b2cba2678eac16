WITH
$event_files,
events AS (FROM file_events),
$timeline,
$programs
SELECT mac AS MAC_ID, date, count(*) AS minute_rows, count(channel) AS channel_minutes,
    count(program_name) AS named_minutes, min(datetime) AS first_minute,
    max(datetime) AS last_minute
FROM minutes LEFT JOIN programs USING (program_id)
GROUP BY mac, date
