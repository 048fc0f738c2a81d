-- uses: typed_events, known_names
WITH judged AS (
    SELECT
        event_id,
        event_ts,
        CASE WHEN event_name = 'purchase_completed' THEN order_id END AS ordered,
        CASE WHEN event_name NOT IN (FROM known_names) THEN 'unknown_name'
             WHEN variant NOT IN ('control', 'treatment') THEN 'unknown_variant'
             WHEN event_ts > '2025-06-29 20:35:00' THEN 'future'
             WHEN ordered IS NULL THEN NULL
             WHEN revenue IS NULL OR revenue < 0 THEN 'bad_revenue'
             WHEN items <= 0 THEN 'bad_items' END AS reason
    FROM typed_events
)
SELECT event_id, event_ts, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT event_id, event_ts, 'repeated_order'
FROM judged
WHERE reason IS NULL AND ordered IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ordered ORDER BY event_ts, event_id) > 1
