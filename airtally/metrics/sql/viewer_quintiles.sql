WITH events AS (FROM raw_viewership_data),
$timeline,
quintiles AS (
    SELECT mac, (ntile(5) OVER (ORDER BY count(*) DESC, mac))::INT AS quintile
    FROM watched
    GROUP BY mac
)
SELECT channel, quintile, count(*) AS viewer_minutes, count(DISTINCT mac) AS viewers,
    count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM watched JOIN quintiles USING (mac)
GROUP BY channel, quintile
