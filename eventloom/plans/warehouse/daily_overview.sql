-- uses: conversion_trend, fct_orders, experiment_deep_dive
SELECT
    trend.*,
    count(o.order_id) AS orders,
    coalesce(sum(o.revenue), 0)::DECIMAL(28, 6) AS revenue,
    effect.uplift,
    effect.ci_low,
    effect.ci_high
FROM conversion_trend AS trend
LEFT JOIN fct_orders AS o
    ON o.order_ts::DATE = trend.day AND coalesce(o.variant, 'unknown') = trend.variant
LEFT JOIN (FROM experiment_deep_dive WHERE variant = 'treatment') AS effect ON true
GROUP BY ALL
