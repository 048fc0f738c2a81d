-- uses: stg_events, stg_users, fct_orders, fct_user_purchases
-- uses: activation_daily, conversion_daily, retention_cohort, quality_suite
WITH sizes (model, row_count) AS (
    SELECT 'stg_events', count(*) FROM stg_events
    UNION ALL SELECT 'stg_users', count(*) FROM stg_users
    UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 'fct_user_purchases', count(*) FROM fct_user_purchases
    UNION ALL SELECT 'activation_daily', count(*) FROM activation_daily
    UNION ALL SELECT 'conversion_daily', count(*) FROM conversion_daily
    UNION ALL SELECT 'retention_cohort', count(*) FROM retention_cohort
)
SELECT
    model,
    CASE WHEN model LIKE 'stg%' THEN 'staging' ELSE 'analytics' END AS layer,
    CASE WHEN model LIKE 'stg%' THEN 'view' ELSE 'table' END AS kind,
    row_count,
    count(status) AS checks,
    count(*) FILTER (status = 'FAIL') AS failed_checks,
    coalesce(sum(failures), 0)::BIGINT AS failures,
    (SELECT bool_and(status = 'PASS') FROM quality_suite) AS build_ok
FROM sizes
LEFT JOIN quality_suite USING (model)
GROUP BY model, row_count
