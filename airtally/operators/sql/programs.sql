-- The program map with one row per id.
programs AS (
    FROM program_mapping
    WHERE program_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY program_id ORDER BY program_name DESC NULLS LAST, genre DESC NULLS LAST) = 1
)
