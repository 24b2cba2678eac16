WITH
$event_files,
events AS (FROM file_events),
$timeline,
channel_days AS (
    SELECT channel, sum(earned) AS earned, count(mac) AS trp,
        count(DISTINCT mac) / nullif(total_viewers, 0) AS reach,
        dense_rank() OVER (PARTITION BY date ORDER BY sum(earned) DESC) AS rank
    FROM minutes JOIN day_viewers USING (date)
    WHERE channel IS NOT NULL
    GROUP BY channel, date, total_viewers
)
SELECT channel, sum(earned) / 60 AS total_viewership_hours, sum(trp)::BIGINT AS trp,
    avg(reach) AS average_reach, count(*) FILTER (rank <= 10) AS top_ten_days
FROM channel_days
GROUP BY channel
