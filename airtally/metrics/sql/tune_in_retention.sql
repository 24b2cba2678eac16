WITH events AS (FROM raw_viewership_data),
$timeline,
numbered AS (
    SELECT mac, channel, datetime = max(datetime) OVER (PARTITION BY mac) AS is_last,
        datetime - to_minutes(row_number() OVER (PARTITION BY mac, channel ORDER BY datetime))
            AS stay
    FROM minutes
),
stays AS (
    SELECT channel, count(*) AS stay_minutes, NOT bool_or(is_last) AS is_finished
    FROM numbered
    WHERE mac IS NOT NULL AND channel IS NOT NULL
    GROUP BY mac, channel, stay
),
lengths AS (
    SELECT channel, stay_minutes, count(*) FILTER (is_finished) AS ended,
        (sum(count(*)) OVER (PARTITION BY channel ORDER BY stay_minutes DESC))::BIGINT AS at_risk
    FROM stays
    GROUP BY channel, stay_minutes
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY channel ORDER BY stay_minutes) AS retention
FROM lengths
WHERE ended > 0
