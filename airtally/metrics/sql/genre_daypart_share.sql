WITH events AS (FROM raw_viewership_data),
$timeline,
$programs,
parts AS (
    SELECT *, ['night', 'morning', 'afternoon', 'evening'][hour(datetime) // 6 + 1] AS daypart
    FROM watched LEFT JOIN programs USING (program_id)
)
SELECT date, daypart, genre, count(*) AS viewer_minutes, count(DISTINCT mac) AS viewers,
    count(*) / sum(count(*)) OVER (PARTITION BY date, daypart) AS share
FROM parts
GROUP BY date, daypart, genre
