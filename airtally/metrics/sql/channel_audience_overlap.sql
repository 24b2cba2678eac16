WITH events AS (FROM raw_viewership_data),
$timeline,
members AS (
    SELECT channel, mac, count(*) OVER (PARTITION BY channel) AS viewers
    FROM (SELECT DISTINCT channel, mac FROM watched)
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.viewers AS viewers_a,
    b.viewers AS viewers_b, count(*) AS shared_viewers,
    count(*) / (a.viewers + b.viewers - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT mac) FROM members) / (a.viewers * b.viewers) AS lift
FROM members a JOIN members b ON a.mac = b.mac AND a.channel < b.channel
GROUP BY a.channel, b.channel, a.viewers, b.viewers
