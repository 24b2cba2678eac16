WITH old_spans AS (
    WITH events AS (FROM raw_viewership_data),
    $timeline
    SELECT mac, event_minute AS span_start, span_end, channel, program_id, code FROM spans
),
new_spans AS (
    WITH events AS (FROM raw_viewership_data UNION ALL FROM next_delivery),
    $timeline
    SELECT mac, event_minute AS span_start, span_end, channel, program_id, code FROM spans
)
SELECT n.*,
    CASE WHEN o.span_start IS NULL THEN 'inserted'
        WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END AS change
FROM new_spans n LEFT JOIN old_spans o
    ON n.mac IS NOT DISTINCT FROM o.mac AND n.span_start = o.span_start
