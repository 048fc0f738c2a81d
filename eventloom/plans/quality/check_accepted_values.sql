-- uses: stg_events, stg_users, known_names
SELECT target, value, count(*) AS occurrences
FROM (
    SELECT 'stg_events.event_name' AS target, event_name AS value
    FROM stg_events WHERE event_name NOT IN (FROM known_names)
    UNION ALL
    SELECT 'stg_events.variant', variant
    FROM stg_events WHERE variant NOT IN ('control', 'treatment')
    UNION ALL
    SELECT 'stg_users.variant', variant
    FROM stg_users WHERE variant NOT IN ('control', 'treatment')
)
GROUP BY target, value
