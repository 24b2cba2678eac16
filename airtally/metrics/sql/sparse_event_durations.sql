WITH events AS (FROM raw_viewership_data),
$timeline,
gaps AS (
    SELECT *,
        coalesce(date_diff('minute', lag(event_minute) OVER device, event_minute), 0) AS since,
        coalesce(date_diff('minute', event_minute, lead(event_minute) OVER device), 0) AS until
    FROM winners
    WINDOW device AS (PARTITION BY mac ORDER BY event_minute)
)
SELECT mac, event_minute AS datetime, channel, code,
    if(is_standby, since, least(until, 10))::DOUBLE AS duration_minutes,
    if(is_standby, since, until)::DOUBLE AS uncapped_minutes
FROM gaps
