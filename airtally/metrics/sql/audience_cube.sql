WITH events AS (FROM raw_viewership_data),
$timeline
SELECT grouping(channel, sat, date)::INT AS level, channel, sat, date,
    count(*) AS viewer_minutes, count(DISTINCT mac) AS viewers
FROM watched
GROUP BY CUBE (channel, sat, date)
HAVING count(*) > 0
