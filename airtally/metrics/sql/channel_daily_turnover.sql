WITH events AS (FROM raw_viewership_data),
$timeline,
today AS (
    SELECT channel, mac, date, date = min(date) OVER (PARTITION BY channel, mac) AS is_new
    FROM (SELECT DISTINCT channel, mac, date FROM watched)
),
yesterday AS (SELECT channel, mac, date + 1 AS date, true AS was_there FROM today)
SELECT channel, date,
    count(*) FILTER (was_there AND is_new IS NOT NULL) AS kept,
    count(*) FILTER (is_new IS NULL) AS lost,
    count(*) FILTER (is_new) AS first_time,
    count(*) FILTER (NOT is_new AND was_there IS NULL) AS returned
FROM today FULL JOIN yesterday USING (channel, mac, date)
WHERE date <= (SELECT last_time::DATE FROM extent)
GROUP BY channel, date
