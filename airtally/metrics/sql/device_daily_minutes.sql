WITH events AS (FROM raw_viewership_data),
$timeline
SELECT mac AS MAC_ID, date, sum(earned)::DOUBLE AS total_viewing_minutes
FROM minutes
GROUP BY mac, date
