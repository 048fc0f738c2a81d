-- uses: fct_orders
SELECT target, value, count(*) AS occurrences
FROM (
    SELECT 'fct_orders.order_id' AS target, order_id AS value FROM fct_orders
    UNION ALL
    SELECT 'event_feed.event_id', event_id FROM event_feed
)
GROUP BY target, value
HAVING count(value) > 1
