SELECT * EXCLUDE (is_null)
FROM (
    SELECT
        delivery_id,
        timezone('UTC', received_at) AS received_at,
        unnest(['event_id', 'event_ts', 'user_id', 'session_id', 'event_name', 'properties'])
            AS column_name,
        unnest([
            event_id IS NULL, event_ts IS NULL, user_id IS NULL, session_id IS NULL,
            event_name IS NULL, properties IS NULL
        ]) AS is_null
    FROM event_feed
)
WHERE is_null
