-- uses: order_events
SELECT order_id, user_id, event_ts AS order_ts, revenue, items, currency, experiment_key, variant
FROM order_events
