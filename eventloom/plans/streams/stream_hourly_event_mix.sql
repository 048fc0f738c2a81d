-- uses: deliveries
SELECT
    date_trunc('hour', event_ts) AS hour,
    event_name,
    count(*) AS events,
    count(*) FILTER (received_at > event_ts + INTERVAL 1 HOUR) AS late_events
FROM (SELECT DISTINCT ON (event_id) * FROM deliveries WHERE is_valid ORDER BY delivery_id)
GROUP BY hour, event_name
