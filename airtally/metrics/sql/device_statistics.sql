WITH events AS (FROM raw_viewership_data),
$timeline,
favourites AS (
    SELECT mac, channel AS favourite_channel, count(*) AS favourite_minutes
    FROM watched
    GROUP BY mac, channel
    QUALIFY row_number() OVER (PARTITION BY mac ORDER BY count(*) DESC, channel) = 1
)
SELECT mac, min(datetime) AS first_minute, max(datetime) AS last_minute,
    count(*) FILTER (is_standby) AS standby_minutes, count(channel) AS channel_minutes,
    count(DISTINCT channel) AS channels,
    count(DISTINCT program_id) FILTER (channel IS NOT NULL) AS programs,
    favourite_channel, favourite_minutes / count(channel) AS favourite_share
FROM minutes LEFT JOIN favourites USING (mac)
WHERE mac IS NOT NULL
GROUP BY mac, favourite_channel, favourite_minutes
