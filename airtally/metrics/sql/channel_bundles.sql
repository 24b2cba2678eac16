WITH events AS (FROM raw_viewership_data),
$timeline,
items AS (
    SELECT mac, channel,
        count(*) OVER (PARTITION BY channel) / count(DISTINCT mac) OVER () AS alone,
        count(DISTINCT mac) OVER () AS baskets
    FROM (SELECT mac, channel FROM watched GROUP BY ALL HAVING count(*) >= 30)
),
pairs AS (
    SELECT a.mac, a.baskets, a.channel AS channel_a, b.channel AS channel_b,
        NULL::VARCHAR AS channel_c, a.alone * b.alone AS by_chance
    FROM items a JOIN items b ON a.mac = b.mac AND a.channel < b.channel
),
triples AS (
    SELECT pairs.* REPLACE (c.channel AS channel_c, by_chance * c.alone AS by_chance)
    FROM pairs JOIN items c ON pairs.mac = c.mac AND channel_b < c.channel
)
SELECT channel_a, channel_b, channel_c, count(*) AS devices, count(*) / baskets AS support,
    count(*) / baskets / by_chance AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY channel_a, channel_b, channel_c, baskets, by_chance
HAVING count(*) >= 2 AND count(*) * 50 >= baskets
