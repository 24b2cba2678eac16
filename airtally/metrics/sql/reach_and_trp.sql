WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, date AS view_date, count(DISTINCT mac) / nullif(total_viewers, 0) AS reach,
    count(mac) AS trp
FROM minutes JOIN day_viewers USING (date)
WHERE channel IS NOT NULL
GROUP BY channel, date, total_viewers
