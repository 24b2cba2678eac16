WITH events AS (FROM raw_viewership_data),
$timeline,
$programs
SELECT mac AS MAC_ID, datetime, channel, program_id, latitude, longitude, code, sat, ts, indextime,
    program_name, genre
FROM filled LEFT JOIN programs USING (program_id)
