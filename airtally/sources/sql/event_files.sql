-- The keys, elements and events of the landed event files.
documents AS (
    SELECT file_name, body
    FROM event_files
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
file_keys AS (SELECT file_name, unnest(json_extract(body, '$.*')) AS value FROM documents),
file_elements AS (
    SELECT file_name, unnest(json_extract(value, '$[*]')) AS element
    FROM file_keys
    WHERE json_type(value) = 'ARRAY'
),
file_events AS (
    SELECT file_name,
        element ->> 'mac' AS mac,
        element ->> 'eventdate' AS eventdate,
        element ->> 'eventtime' AS eventtime,
        element ->> 'chname' AS chname,
        element ->> 'program_id' AS program_id,
        element ->> 'geo_location' AS geo_location,
        element ->> 'code' AS code,
        element ->> 'sat' AS sat,
        element ->> 'ts' AS ts,
        element ->> 'indextime' AS indextime
    FROM file_elements
    WHERE json_type(element) = 'OBJECT'
)
