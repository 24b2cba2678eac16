WITH events AS (FROM raw_viewership_data),
$timeline
SELECT mac AS MAC_ID, sum(earned) / count(DISTINCT date) AS average_viewing_duration_minutes,
    (row_number() OVER (ORDER BY sum(earned) / count(DISTINCT date) DESC, mac))::INT AS "position"
FROM minutes
WHERE mac IS NOT NULL
GROUP BY mac
QUALIFY "position" <= 10
