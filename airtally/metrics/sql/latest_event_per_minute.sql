WITH events AS (FROM raw_viewership_data),
$timeline,
$programs
SELECT mac, event_minute AS minute_bucket, count(*) OVER contest AS event_count,
    event_time AS eventdatetime, chname, program_id, code, indextime, latitude, longitude,
    program_name, genre
FROM timed LEFT JOIN programs USING (program_id)
WINDOW contest AS (PARTITION BY mac, event_minute)
QUALIFY recency = min(recency) OVER contest
