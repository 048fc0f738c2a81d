-- uses: typed_events
SELECT
    c.event_id,
    c.user_id,
    c.event_ts AS checkout_ts,
    p.event_id AS purchase_event_id,
    (epoch_us(p.event_ts) - epoch_us(c.event_ts)) / 1e6 AS seconds_to_purchase,
    p.revenue,
    p.is_repeat
FROM (SELECT * FROM typed_events WHERE event_name = 'checkout_started') AS c
LEFT JOIN (
    SELECT *, rank() OVER (PARTITION BY user_id ORDER BY event_ts) > 1 AS is_repeat
    FROM typed_events
    WHERE event_name = 'purchase_completed'
) AS p
    ON p.user_id = c.user_id
    AND p.event_ts >= c.event_ts
    AND p.event_ts < c.event_ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_ts, p.event_id) = 1
