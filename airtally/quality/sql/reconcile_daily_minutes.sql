WITH events AS (FROM raw_viewership_data),
$timeline
SELECT date, count(DISTINCT mac) AS total_viewers, count(*) AS filled_minutes,
    sum(earned)::BIGINT AS earned_minutes,
    count(*) FILTER (channel IS NULL) AS null_channel_minutes,
    count(*) FILTER (channel = '') AS empty_channel_minutes,
    count(channel) FILTER (is_standby) AS standby_channel_minutes,
    count(*) FILTER (code IS NULL) AS null_code_minutes,
    count(*) FILTER (mac IS NULL) AS null_mac_minutes
FROM minutes
GROUP BY date
