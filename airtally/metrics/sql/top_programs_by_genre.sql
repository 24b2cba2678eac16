WITH events AS (FROM raw_viewership_data),
$timeline,
$programs
SELECT program_id, genre, program_name, count(*) AS viewer_minutes, count(DISTINCT mac) AS viewers,
    (dense_rank() OVER (PARTITION BY genre ORDER BY count(*) DESC))::INT AS rank
FROM watched JOIN programs USING (program_id)
WHERE genre IS NOT NULL
GROUP BY program_id, genre, program_name
QUALIFY rank <= 10
