WITH events AS (FROM raw_viewership_data),
$timeline,
fixes AS (
    SELECT DISTINCT mac, event_time, latitude, longitude
    FROM timed
    WHERE mac IS NOT NULL AND has_position
),
moves AS (
    SELECT mac, event_time - lag(event_time) OVER track AS elapsed,
        sin(radians(latitude)) * sin(radians(lag(latitude) OVER track))
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
            * cos(radians(longitude - lag(longitude) OVER track)) AS cosine
    FROM fixes
    WINDOW track AS (PARTITION BY mac ORDER BY event_time, latitude, longitude)
)
SELECT mac, count(*) AS fixes,
    count(*) FILTER (elapsed <= INTERVAL 600 SECOND AND cosine < cos(50 / 6371)) AS jumps,
    jumps >= 10 AS is_shared
FROM moves
GROUP BY mac
