-- uses: deliveries
SELECT
    delivery_id,
    CASE WHEN is_valid THEN d.event_id END AS event_id,
    CASE WHEN NOT is_valid THEN 'invalid'
         WHEN d.event_id IN (SELECT lower(event_id) FROM raw_events) THEN 'stored'
         WHEN delivery_id > min(delivery_id) OVER (PARTITION BY is_valid, d.event_id) THEN 'repeat'
         ELSE 'inserted' END AS outcome
FROM deliveries AS d
