WITH
$event_files,
key_counts AS (
    SELECT file_name, count(*) AS keys, count(*) FILTER (json_type(value) <> 'ARRAY') AS skipped
    FROM file_keys
    GROUP BY file_name
),
element_counts AS (
    SELECT file_name, count(*) AS elements, count(*) FILTER (json_type(element) = 'OBJECT') AS used
    FROM file_elements
    GROUP BY file_name
)
SELECT file_name,
    CASE WHEN file_name NOT IN (SELECT file_name FROM documents) THEN 'invalid'
        WHEN used > 0 THEN 'ok' ELSE 'no_events' END AS status,
    coalesce(keys, 0) AS key_count, coalesce(skipped, 0) AS skipped_keys,
    coalesce(used, 0) AS event_count, coalesce(elements - used, 0) AS skipped_elements,
    nullif(min(file_name) OVER (PARTITION BY body), file_name) AS copy_of
FROM event_files LEFT JOIN key_counts USING (file_name) LEFT JOIN element_counts USING (file_name)
