WITH events AS (FROM raw_viewership_data),
$timeline
SELECT mac, event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY mac ORDER BY event_time) AS silent_until,
    date_diff('second', event_time, coalesce(silent_until, last_time)) AS silent_seconds,
    channel, code, is_standby AS after_standby
FROM second_winners, extent
QUALIFY silent_seconds > 6 * 3600
