-- uses: checkout_next_purchase
SELECT event_id, user_id, checkout_ts, checkout_ts + INTERVAL 24 HOUR AS expired_at, cart_value
FROM checkout_next_purchase
JOIN typed_events USING (event_id, user_id)
WHERE purchase_event_id IS NULL AND expired_at <= '2025-06-29 20:30:00'
