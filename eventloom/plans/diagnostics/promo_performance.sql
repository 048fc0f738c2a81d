-- uses: typed_events
SELECT
    day,
    promo_id,
    count(*) FILTER ('product_view' IN names) AS viewers,
    count(*) FILTER ('checkout_started' IN names) AS checkout_starters,
    count(*) FILTER ('purchase_completed' IN names) AS purchasers,
    coalesce(sum(spent), 0)::DECIMAL(28, 6) AS revenue
FROM (
    SELECT
        event_ts::DATE AS day, promo_id, user_id,
        list(event_name) AS names,
        sum(revenue) FILTER (event_name = 'purchase_completed') AS spent
    FROM typed_events
    WHERE promo_id = 'PROMO_X' AND event_ts >= '2025-05-30 20:30:00'
    GROUP BY ALL
)
GROUP BY day, promo_id
