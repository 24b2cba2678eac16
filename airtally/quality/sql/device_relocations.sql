WITH events AS (FROM raw_viewership_data),
$timeline,
cells AS (
    SELECT mac, event_time::DATE AS date, (floor(latitude * 8) + 0.5) / 8 AS to_latitude,
        (floor(longitude * 8) + 0.5) / 8 AS to_longitude, count(*) AS positions
    FROM timed
    WHERE mac IS NOT NULL AND has_position
    GROUP BY ALL
),
homes AS (
    FROM cells
    QUALIFY positions >= 3 AND 2 * positions > sum(positions) OVER (PARTITION BY mac, date)
),
moves AS (
    SELECT mac, date, lag(to_latitude) OVER device AS from_latitude,
        lag(to_longitude) OVER device AS from_longitude, to_latitude, to_longitude
    FROM homes
    WINDOW device AS (PARTITION BY mac ORDER BY date)
),
measured AS (
    SELECT *,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(to_latitude - from_latitude) / 2), 2)
            + cos(radians(from_latitude)) * cos(radians(to_latitude))
                * pow(sin(radians(to_longitude - from_longitude) / 2), 2)))) AS km
    FROM moves
    WHERE from_latitude IS NOT NULL
)
SELECT * EXCLUDE (km), round(km) AS distance_km FROM measured WHERE km > 50
