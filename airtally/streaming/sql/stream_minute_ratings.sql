WITH events AS (FROM raw_viewership_data),
$timeline
SELECT channel, datetime, count(*) AS viewers FROM watched GROUP BY channel, datetime
