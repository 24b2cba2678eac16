-- The lines of the program files, each read by the header of its own file.
split_files AS (
    SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM program_files
),
split_lines AS (
    SELECT file_name, file_date, string_split(lines[1], chr(9)) AS header, unnest(lines[2:]) AS line
    FROM split_files
),
split_fields AS (
    SELECT *,
        list_transform(
            regexp_extract_all(line || chr(9), '("[^"]*"|[^\t]*)\t', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%"' THEN field[2:-2] ELSE field END, '')
        ) AS fields
    FROM split_lines
),
program_lines AS (
    SELECT file_name, file_date,
        fields[list_position(header, 'program_id')] AS program_id,
        fields[list_position(header, 'program_name')] AS program_name,
        fields[list_position(header, 'genre')] AS genre
    FROM split_fields
)
