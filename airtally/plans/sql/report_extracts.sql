WITH events AS (FROM raw_viewership_data),
$timeline,
figures AS (
    SELECT channel, date, sum(earned) / 60 AS "hours", count(mac)::DOUBLE AS trp,
        count(DISTINCT mac) / nullif(total_viewers, 0) AS reach
    FROM minutes JOIN day_viewers USING (date)
    WHERE channel IS NOT NULL
    GROUP BY channel, date, total_viewers
)
SELECT metric, channel, date, value,
    row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, date, channel)
        AS "position"
FROM figures UNPIVOT INCLUDE NULLS (value FOR metric IN ("hours", trp, reach))
