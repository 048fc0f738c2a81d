-- The purchases that carry an order id.
-- uses: typed_events
SELECT * FROM typed_events WHERE event_name = 'purchase_completed' AND order_id IS NOT NULL
