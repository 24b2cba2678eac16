WITH
$program_files,
$programs,
newest AS (
    FROM (FROM program_lines UNION ALL BY NAME FROM programs)
    WHERE program_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY program_id
        ORDER BY file_date DESC NULLS LAST, file_name DESC, program_name DESC NULLS LAST,
            genre DESC NULLS LAST) = 1
)
SELECT n.program_id, n.program_name, n.genre,
    CASE WHEN p.program_id IS NULL THEN 'inserted'
        WHEN n.program_name IS DISTINCT FROM p.program_name OR n.genre IS DISTINCT FROM p.genre
        THEN 'updated' ELSE 'unchanged' END AS change,
    file_name AS source_file
FROM newest n LEFT JOIN programs p ON n.program_id = p.program_id
