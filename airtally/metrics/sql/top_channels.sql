WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, date, sum(earned) / 60 AS total_viewership_hours,
    (dense_rank() OVER (PARTITION BY date ORDER BY sum(earned) DESC))::INT AS rank
FROM minutes
WHERE channel IS NOT NULL
GROUP BY channel, date
QUALIFY rank <= 10
