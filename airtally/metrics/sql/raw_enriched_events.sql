WITH events AS (FROM raw_viewership_data),
$timeline
SELECT mac, eventdate, eventtime, chname, program_id, geo_location, code, sat, ts, indextime,
    latitude, longitude, program_name, event_time AS eventdatetime
FROM parsed LEFT JOIN program_mapping USING (program_id)
