WITH events AS (FROM raw_viewership_data),
$timeline,
audiences AS (SELECT channel, datetime, count(*) AS viewers FROM watched GROUP BY ALL),
clock AS (
    SELECT channel, date, unnest(range(date, date + 1, INTERVAL 1 MINUTE)) AS datetime
    FROM (SELECT DISTINCT channel, date FROM watched)
),
curve AS (
    SELECT channel, date, datetime, coalesce(viewers, 0) AS audience,
        if(count(*) OVER run = 60, coalesce(sum(viewers) OVER run, 0), -1) AS hour_minutes
    FROM clock LEFT JOIN audiences USING (channel, datetime)
    WINDOW run AS (
        PARTITION BY channel, date ORDER BY datetime ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING)
)
SELECT channel, date, max(audience) AS peak_viewers,
    first(datetime ORDER BY audience DESC, datetime) AS peak_minute,
    max(hour_minutes) / 60 AS best_hour_audience,
    first(datetime ORDER BY hour_minutes DESC, datetime) AS best_hour_start
FROM curve
GROUP BY channel, date
