WITH
$program_files,
editions AS (
    SELECT max(file_name) AS file_name, row_number() OVER (ORDER BY file_date) AS edition,
        lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM program_files
    GROUP BY file_date
),
entries AS (
    FROM program_lines JOIN editions USING (file_name)
    WHERE program_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY edition, program_id
        ORDER BY program_name DESC NULLS LAST, genre DESC NULLS LAST) = 1
),
numbered AS (
    SELECT *,
        edition - row_number() OVER (PARTITION BY program_id, program_name, genre ORDER BY edition)
            AS run
    FROM entries
)
SELECT program_id, min(file_date) AS valid_from, last(next_date ORDER BY edition) AS valid_to,
    program_name, genre
FROM numbered
GROUP BY program_id, program_name, genre, run
