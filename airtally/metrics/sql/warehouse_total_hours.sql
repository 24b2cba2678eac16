WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, date, sum(if(code IS NULL, 0, earned)) / 60 AS total_viewership_hours
FROM minutes
WHERE channel <> ''
GROUP BY channel, date
