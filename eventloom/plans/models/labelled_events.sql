-- The stored events with their UTC day and their variant label.
-- uses: stored_events
SELECT * REPLACE (coalesce(nullif(variant, ''), 'unknown') AS variant), event_ts::DATE AS day
FROM stored_events
