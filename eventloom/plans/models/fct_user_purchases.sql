-- uses: order_events
SELECT
    user_id,
    min(event_ts) AS first_purchase_ts,
    count(*) AS orders_count,
    sum(revenue)::DECIMAL(28, 6) AS total_revenue
FROM order_events
GROUP BY user_id
