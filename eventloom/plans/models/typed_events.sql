-- The stored events with every property that some query reads.
-- uses: stored_events, payload_values
SELECT
    e.event_id, e.event_ts, e.user_id, e.session_id, e.event_name, e.experiment_key,
    nullif(e.variant, '') AS variant,
    p.* EXCLUDE (event_id)
FROM stored_events AS e
LEFT JOIN (
    SELECT
        event_id,
        max(text) FILTER (key = 'platform') AS platform,
        max(text) FILTER (key = 'referrer') AS referrer,
        max(text) FILTER (key = 'signup_method') AS signup_method,
        max(text) FILTER (key = 'country') AS country,
        max(text) FILTER (key = 'product_id') AS product_id,
        max(text) FILTER (key = 'category') AS category,
        max(amount) FILTER (key = 'price') AS price,
        max(whole) FILTER (key = 'quantity') AS quantity,
        max(amount) FILTER (key = 'cart_value') AS cart_value,
        max(whole) FILTER (key = 'items') AS items,
        max(text) FILTER (key = 'order_id') AS order_id,
        max(amount) FILTER (key = 'revenue') AS revenue,
        max(text) FILTER (key = 'currency') AS currency,
        max(text) FILTER (key = 'promo_id') AS promo_id,
        max(text) FILTER (key = 'utm_campaign') AS utm_campaign
    FROM payload_values
    GROUP BY event_id
) AS p USING (event_id)
