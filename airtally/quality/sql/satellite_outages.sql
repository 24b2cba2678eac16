WITH events AS (FROM raw_viewership_data),
$timeline,
out_minutes AS (
    SELECT sat, datetime, count(*) FILTER (code = 'SNOSIG') AS lost
    FROM minutes
    WHERE mac IS NOT NULL AND sat <> '' AND NOT is_standby
        AND datetime < event_minute + INTERVAL 10 MINUTE
    GROUP BY sat, datetime
    HAVING lost >= 2 AND 2 * lost >= count(*)
),
runs AS (
    SELECT *, epoch(datetime) / 60 - row_number() OVER (PARTITION BY sat ORDER BY datetime) AS run
    FROM out_minutes
)
SELECT sat, min(datetime) AS outage_start, count(*) AS outage_minutes, max(lost) AS peak_devices,
    sum(lost)::BIGINT AS lost_viewer_minutes
FROM runs
GROUP BY sat, run
