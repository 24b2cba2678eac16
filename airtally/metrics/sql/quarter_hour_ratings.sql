WITH events AS (FROM raw_viewership_data),
$timeline,
quarters AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, datetime) AS quarter_start FROM watched)
SELECT channel, quarter_start, count(DISTINCT mac) AS viewers, count(*) / 15 AS average_audience,
    count(*) / 15 / total_viewers AS rating,
    count(*) / sum(count(*)) OVER (PARTITION BY quarter_start) AS share
FROM quarters JOIN day_viewers USING (date)
GROUP BY channel, quarter_start, total_viewers
