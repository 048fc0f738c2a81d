-- uses: kpi_day_over_day, segment_top_deltas
SELECT
    v.*,
    k.exposure_to_checkout,
    k.conversion AS checkout_to_purchase,
    k.exposure_to_checkout_change_pp,
    k.conversion_change_pp AS checkout_to_purchase_change_pp,
    CASE round(abs(k.conversion_change_pp), 9) > round(abs(k.exposure_to_checkout_change_pp), 9)
         WHEN true THEN 'checkout_to_purchase'
         WHEN false THEN 'exposure_to_checkout' END AS main_stage,
    s.dimension AS top_dimension,
    s.segment AS top_segment
FROM (
    SELECT day, count(*) AS raw_events, count(DISTINCT (variant, user_id)) AS users_exposed
    FROM labelled_events
    WHERE day >= '2025-06-22'
    GROUP BY day
) AS v
JOIN kpi_day_over_day AS k ON k.day = v.day AND k.scope = 'overall'
LEFT JOIN segment_top_deltas AS s ON s.day = v.day AND s.rank = 1
