-- uses: typed_events
SELECT
    user_id,
    session_id,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    last(event_name ORDER BY event_ts, event_id) AS last_event_name,
    first(referrer ORDER BY event_ts, event_id) FILTER (event_name = 'app_open') AS referrer,
    count(*) AS events,
    count(*) FILTER (event_name = 'product_view') AS views,
    count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_name = 'checkout_started') AS checkouts,
    count(order_id) FILTER (event_name = 'purchase_completed') AS orders,
    coalesce(
        sum(revenue) FILTER (event_name = 'purchase_completed' AND order_id IS NOT NULL), 0
    )::DECIMAL(28, 6) AS revenue
FROM typed_events
GROUP BY user_id, session_id
