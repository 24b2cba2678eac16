WITH events AS (FROM raw_viewership_data),
$timeline,
device_days AS (
    SELECT mac,
        unnest(generate_series(min(event_time)::DATE, max(last_time)::DATE, INTERVAL 1 DAY))::DATE
            AS date
    FROM second_winners, extent
    GROUP BY mac
)
SELECT mac, date, event_time AS last_event_time, channel, program_id, code,
    (date - event_time::DATE)::INT AS days_silent
FROM device_days JOIN second_winners USING (mac)
WHERE event_time::DATE <= date
QUALIFY recency = min(recency) OVER (PARTITION BY mac, date)
