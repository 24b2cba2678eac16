-- Terms over a table `events`, from valid times to one row per device and minute.
parsed AS (
    SELECT *,
        chname AS channel,
        CASE WHEN regexp_full_match(
                eventdate || ' ' || eventtime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND NOT starts_with(eventdate, '0000')
            THEN try_strptime(eventdate || ' ' || eventtime, '%Y-%m-%d %H:%M:%S')
        END AS event_time,
        TRY_CAST(trim(split_part(geo_location, ',', 1)) AS DOUBLE) AS latitude,
        TRY_CAST(trim(split_part(geo_location, ',', 2)) AS DOUBLE) AS longitude,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
            AND (latitude <> 0 OR longitude <> 0), false) AS has_position,
        code IS NOT DISTINCT FROM 'SSTAND' AS is_standby
    FROM events
),
timed AS (
    SELECT *,
        date_trunc('minute', event_time) AS event_minute,
        row_number() OVER (
            PARTITION BY mac
            ORDER BY event_time DESC, TRY_CAST(indextime AS BIGINT) DESC NULLS LAST,
                indextime DESC NULLS LAST, chname DESC NULLS LAST, program_id DESC NULLS LAST,
                geo_location DESC NULLS LAST, code DESC NULLS LAST, sat DESC NULLS LAST,
                ts DESC NULLS LAST
        ) AS recency
    FROM parsed
    WHERE event_time IS NOT NULL
),
second_winners AS (
    FROM timed
    WHERE mac IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY mac, event_time)
),
switches AS (
    SELECT mac, event_time, channel AS to_channel,
        lag(channel) OVER (PARTITION BY mac ORDER BY event_time) AS from_channel
    FROM second_winners
    QUALIFY from_channel <> to_channel
),
winners AS (
    FROM timed QUALIFY recency = min(recency) OVER (PARTITION BY mac, event_minute)
),
spans AS (
    SELECT *,
        coalesce(lead(event_minute) OVER (PARTITION BY mac ORDER BY event_minute),
            event_minute + INTERVAL 1 MINUTE) AS span_end
    FROM winners
),
filled AS (
    SELECT *, unnest(range(event_minute, span_end, INTERVAL 1 MINUTE)) AS datetime FROM spans
),
minutes AS (
    SELECT *,
        datetime::DATE AS date,
        coalesce(
            CASE WHEN is_standby THEN date_diff('minute', lag(datetime) OVER device, datetime)
                ELSE date_diff('minute', datetime, lead(datetime) OVER device) END, 0) AS earned
    FROM filled
    WINDOW device AS (PARTITION BY mac ORDER BY datetime)
),
day_viewers AS (SELECT date, count(DISTINCT mac) AS total_viewers FROM minutes GROUP BY date),
watched AS (FROM minutes WHERE mac IS NOT NULL AND channel IS NOT NULL),
extent AS (
    SELECT max(event_time) AS last_time, count(DISTINCT mac) AS devices
    FROM timed
    WHERE mac IS NOT NULL
)
