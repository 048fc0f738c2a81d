-- uses: fct_orders, conversion_daily
SELECT 'stg_events.event_ts' AS target, event_id AS row_label, event_ts AS row_ts,
       NULL::DOUBLE AS value
FROM stored_events WHERE event_ts > '2025-06-29 20:35:00'
UNION ALL
SELECT 'fct_orders.revenue', order_id, order_ts, revenue FROM fct_orders WHERE revenue < 0
UNION ALL
SELECT 'fct_orders.items', order_id, order_ts, items FROM fct_orders WHERE items <= 0
UNION ALL
SELECT 'conversion_daily.checkout_to_purchase_rate_24h', variant, event_day,
       checkout_to_purchase_rate_24h
FROM conversion_daily WHERE checkout_to_purchase_rate_24h NOT BETWEEN 0 AND 1
