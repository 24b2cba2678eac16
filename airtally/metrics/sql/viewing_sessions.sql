WITH events AS (FROM raw_viewership_data),
$timeline,
numbered AS (
    SELECT *, count(*) FILTER (is_standby) OVER device AS sitting,
        lead(datetime) OVER device IS NOT NULL AS is_followed
    FROM minutes
    WINDOW device AS (PARTITION BY mac ORDER BY datetime)
)
SELECT mac, min(datetime) AS session_start, count(*) AS session_minutes,
    count(DISTINCT channel) AS channels, first(channel ORDER BY datetime) AS first_channel,
    last(channel ORDER BY datetime) AS last_channel, bool_and(is_followed) AS ended_by_standby
FROM numbered
WHERE mac IS NOT NULL AND NOT is_standby
GROUP BY mac, sitting
