WITH events AS (FROM raw_viewership_data),
$timeline,
channel_hours AS (
    SELECT channel, date, sum(if(code IS NULL, 0, earned)) / 60 AS total_viewership_hours
    FROM minutes
    WHERE channel <> ''
    GROUP BY channel, date
)
SELECT *, (dense_rank() OVER (PARTITION BY date ORDER BY total_viewership_hours DESC))::INT AS rank
FROM channel_hours
QUALIFY rank <= 10
