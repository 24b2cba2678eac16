WITH events AS (FROM raw_viewership_data),
$timeline,
addresses AS (
    SELECT mac, min(event_time) AS first_seen, count(*) AS event_count FROM timed GROUP BY mac
)
SELECT mac, first(mac) OVER (PARTITION BY upper(mac) ORDER BY first_seen, mac) AS original_mac,
    first_seen, event_count
FROM addresses
QUALIFY mac <> original_mac
