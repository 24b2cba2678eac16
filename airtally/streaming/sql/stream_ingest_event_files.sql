WITH
$event_files
SELECT file_name, eventdate, count(*) AS event_count, count(DISTINCT mac) AS devices,
    count(program_id) AS with_program
FROM file_events
GROUP BY file_name, eventdate
