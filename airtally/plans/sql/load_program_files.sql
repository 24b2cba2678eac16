WITH
$program_files
SELECT file_name, program_id, program_name, genre FROM program_lines
