-- The store once the feed is merged into it.
-- uses: stored_events, stream_ingest_events
SELECT * FROM stored_events
UNION ALL
SELECT * EXCLUDE (delivery_id) FROM stream_ingest_events
