-- The event store.
SELECT * REPLACE (timezone('UTC', event_ts) AS event_ts) FROM raw_events
