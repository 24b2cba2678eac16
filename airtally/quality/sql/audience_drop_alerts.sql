WITH events AS (FROM raw_viewership_data),
$timeline,
audiences AS (SELECT channel, datetime, count(*) AS audience FROM watched GROUP BY ALL),
clock AS (
    SELECT channel,
        unnest(generate_series(min(datetime), max(last_time), INTERVAL 1 MINUTE)) AS datetime
    FROM audiences, extent
    GROUP BY channel
)
SELECT channel, datetime, coalesce(audience, 0) AS viewers,
    sum(audience) OVER (
        PARTITION BY channel ORDER BY datetime ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
    ) / 10 AS baseline
FROM clock LEFT JOIN audiences USING (channel, datetime)
QUALIFY baseline >= 2 AND viewers <= baseline / 2
