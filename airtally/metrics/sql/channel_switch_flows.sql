WITH events AS (FROM raw_viewership_data),
$timeline,
flows AS (
    SELECT from_channel, to_channel, count(*) AS switches, count(DISTINCT mac) AS devices
    FROM switches
    GROUP BY from_channel, to_channel
)
SELECT forth.*,
    forth.switches / sum(forth.switches) OVER (PARTITION BY forth.from_channel) AS share,
    forth.switches - coalesce(back.switches, 0) AS net_switches
FROM flows forth LEFT JOIN flows back
    ON forth.from_channel = back.to_channel AND forth.to_channel = back.from_channel
