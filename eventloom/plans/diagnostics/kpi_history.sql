-- The KPI snapshot of every day and variant.
-- uses: labelled_events, checkout_starters, order_events
SELECT
    day,
    variant,
    count(DISTINCT user_id) AS users_exposed,
    count(DISTINCT user_id) FILTER (converted IS NOT NULL) AS users_started_checkout,
    count(DISTINCT user_id) FILTER (converted) AS users_purchased,
    users_purchased / nullif(users_started_checkout, 0) AS checkout_to_purchase_rate_24h,
    coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue
FROM labelled_events
LEFT JOIN checkout_starters USING (user_id, variant, day)
LEFT JOIN (SELECT event_id, revenue FROM order_events) USING (event_id)
GROUP BY day, variant
