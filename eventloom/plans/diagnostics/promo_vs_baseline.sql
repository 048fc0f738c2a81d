-- uses: typed_events
WITH recent AS (
    SELECT
        promo_id,
        CASE WHEN event_name = 'checkout_started' THEN user_id END AS starter,
        CASE WHEN event_name = 'purchase_completed' THEN user_id END AS purchaser,
        CASE WHEN event_name = 'purchase_completed' THEN revenue END AS spent
    FROM typed_events
    WHERE event_ts >= '2025-05-30 20:30:00'
)
SELECT *, 100 * (conversion - baseline_conversion) AS gap_pp
FROM (
    SELECT
        promo_id,
        count(DISTINCT starter) AS starters,
        count(DISTINCT purchaser) AS purchasers,
        coalesce(sum(spent), 0)::DECIMAL(28, 6) AS revenue,
        purchasers / nullif(starters, 0) AS conversion
    FROM recent
    GROUP BY promo_id
)
JOIN (
    SELECT
        count(DISTINCT starter) AS baseline_starters,
        count(DISTINCT purchaser) AS baseline_purchasers,
        coalesce(sum(spent), 0)::DECIMAL(28, 6) AS baseline_revenue,
        baseline_purchasers / nullif(baseline_starters, 0) AS baseline_conversion
    FROM recent
    WHERE promo_id IS NULL
) ON promo_id IS NOT NULL
