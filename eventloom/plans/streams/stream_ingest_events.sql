-- uses: deliveries, append_new_events
SELECT * EXCLUDE (delivery_id, received_at, is_valid), delivery_id
FROM deliveries
WHERE delivery_id IN (SELECT delivery_id FROM append_new_events WHERE outcome = 'inserted')
