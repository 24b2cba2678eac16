WITH events AS (FROM raw_viewership_data),
$timeline,
arrivals AS (SELECT channel, mac, min(date) AS first_date FROM watched GROUP BY channel, mac),
calendar AS (
    SELECT channel,
        unnest(generate_series(min(first_date), max(last_time)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM arrivals, extent
    GROUP BY channel
)
SELECT channel, date, count(*) FILTER (first_date = date) AS new_viewers,
    count(*) AS cumulative_viewers, count(*) / (SELECT devices FROM extent) AS cumulative_reach
FROM calendar JOIN arrivals USING (channel)
WHERE first_date <= date
GROUP BY channel, date
