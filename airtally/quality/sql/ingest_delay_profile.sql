WITH events AS (FROM raw_viewership_data),
$timeline,
delays AS (
    SELECT event_time::DATE AS date, sat,
        CASE WHEN regexp_full_match(indextime, '[0-9]{1,18}') THEN indextime::BIGINT END AS indexed,
        indexed - epoch_ms(event_time) AS delay
    FROM timed
),
grouped AS (
    SELECT date, sat, count(*) AS event_count, count(*) - count(delay) AS unreadable,
        count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (indexed >= epoch_ms((date + 1)::TIMESTAMP)) AS after_day_end,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays
    GROUP BY date, sat
)
SELECT * EXCLUDE (ascending),
    ascending[ceil(len(ascending) / 2)::BIGINT] AS median_ms,
    ascending[ceil(99 * len(ascending) / 100)::BIGINT] AS p99_ms,
    ascending[-1] AS max_ms
FROM grouped
