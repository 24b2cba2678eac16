WITH old_figures AS (
    WITH events AS (FROM raw_viewership_data),
    $timeline
    SELECT channel, date, sum(earned) / 60 AS hours_before, count(mac) AS trp_before
    FROM minutes
    GROUP BY channel, date
),
new_figures AS (
    WITH events AS (FROM raw_viewership_data UNION ALL FROM next_delivery),
    $timeline
    SELECT channel, date, sum(earned) / 60 AS hours_after, count(mac) AS trp_after
    FROM minutes
    GROUP BY channel, date
)
SELECT channel, date, hours_before, hours_after, trp_before, trp_after,
    (hours_before IS DISTINCT FROM hours_after OR trp_before IS DISTINCT FROM trp_after) AS restated
FROM old_figures FULL JOIN new_figures USING (channel, date)
WHERE channel IS NOT NULL
