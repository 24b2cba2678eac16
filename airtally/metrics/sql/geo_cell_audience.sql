WITH events AS (FROM raw_viewership_data),
$timeline,
placed AS (
    SELECT mac, channel, date,
        CASE WHEN has_position THEN floor(latitude * 4)::INT END AS cell_lat,
        CASE WHEN has_position THEN floor(longitude * 4)::INT END AS cell_lon
    FROM watched
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_lon, date, channel) AS channel_minutes
    FROM placed
)
SELECT cell_lat, cell_lon, date, count(*) AS viewer_minutes, count(DISTINCT mac) AS viewers,
    first(channel ORDER BY channel_minutes DESC, channel) AS top_channel,
    max(channel_minutes) / count(*) AS top_share
FROM counted
GROUP BY cell_lat, cell_lon, date
