SELECT delivery_id, event_id, timezone('UTC', event_ts) AS event_ts, user_id
FROM event_feed
ANTI JOIN raw_events USING (user_id)
WHERE event_name = 'purchase_completed' AND user_id IS NOT NULL
