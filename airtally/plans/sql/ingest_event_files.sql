WITH
$event_files
SELECT * EXCLUDE (file_name) FROM file_events
