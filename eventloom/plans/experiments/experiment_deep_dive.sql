-- uses: checkout_starters, windowed_uplift, aov_by_variant
SELECT
    v.*, u.uplift, u.ci_low, u.ci_high,
    CASE WHEN v.variant IN ('control', 'treatment') THEN coalesce(a.orders, 0) END AS orders,
    a.aov
FROM (
    SELECT variant, count(*) AS starters, count(*) FILTER (converted) AS converters,
           converters / starters AS rate
    FROM checkout_starters
    WHERE day >= '2025-05-31'
    GROUP BY variant
) AS v
LEFT JOIN windowed_uplift AS u ON v.variant = 'treatment' AND u.control_n > 0
LEFT JOIN aov_by_variant AS a ON a.variant = v.variant
