WITH events AS (FROM raw_viewership_data),
$timeline,
$programs
SELECT program_id, date, program_name, genre, count(*) AS viewer_minutes,
    count(DISTINCT mac) AS viewers, count(DISTINCT channel) AS channels,
    count(*) / count(DISTINCT mac) AS average_minutes, count(DISTINCT mac) / total_viewers AS reach
FROM watched JOIN day_viewers USING (date) LEFT JOIN programs USING (program_id)
WHERE program_id IS NOT NULL
GROUP BY program_id, date, program_name, genre, total_viewers
