-- uses: checkout_starters
SELECT
    day::TIMESTAMP AS event_day,
    variant,
    count(*) AS users_started_checkout,
    count(*) FILTER (converted) AS users_purchased_24h,
    avg(converted::INTEGER) AS checkout_to_purchase_rate_24h
FROM checkout_starters
GROUP BY day, variant
