WITH events AS (FROM raw_viewership_data),
$timeline,
unmapped AS (
    SELECT *, count(chname) OVER (PARTITION BY program_id, chname) AS channel_events
    FROM parsed ANTI JOIN program_mapping USING (program_id)
    WHERE program_id IS NOT NULL
)
SELECT program_id, count(*) AS event_count, count(DISTINCT mac) AS devices,
    first(chname ORDER BY channel_events DESC, chname) AS top_channel,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM unmapped
GROUP BY program_id
