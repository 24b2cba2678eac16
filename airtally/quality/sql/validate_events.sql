WITH events AS (FROM raw_viewership_data),
$timeline,
$programs,
faults AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (event_time IS NULL) AS bad_time,
        count(*) FILTER (coalesce(mac, '') = '') AS missing_mac,
        count(*) FILTER (coalesce(chname, '') = '') AS missing_channel,
        count(*) FILTER (coalesce(code, '') = '') AS missing_code,
        count(geo_location) FILTER (NOT has_position) AS bad_position,
        count(*) FILTER (NOT regexp_full_match(coalesce(indextime, ''), '[0-9]{1,18}'))
            AS bad_indextime,
        count(program_id) FILTER (program_id NOT IN (SELECT program_id FROM programs))
            AS unknown_program,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM events)) AS repeated_row
    FROM parsed
)
SELECT rule, failed_rows, total_rows
FROM faults UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE (total_rows))))
