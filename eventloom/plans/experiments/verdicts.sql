-- The decision on all events, on the last 30 days' conversion, and on each experiment key.
-- uses: checkout_starters, experiment_starters, order_events
WITH evidence AS (
    SELECT unnest(['all', 'recent']) AS scope
    UNION ALL BY NAME
    SELECT 'all' AS scope, variant, converted FROM checkout_starters
    UNION ALL BY NAME
    SELECT 'all' AS scope, variant, order_id, revenue FROM order_events
    UNION ALL BY NAME
    SELECT 'recent' AS scope, variant, converted FROM checkout_starters WHERE day >= '2025-05-31'
    UNION ALL BY NAME
    SELECT DISTINCT 'key' AS scope, experiment_key FROM stored_events
    UNION ALL BY NAME
    SELECT 'key' AS scope, experiment_key, variant, converted FROM experiment_starters
    UNION ALL BY NAME
    SELECT 'key' AS scope, experiment_key, variant, order_id, revenue FROM order_events
)
SELECT
    * EXCLUDE (margin),
    CASE WHEN ci_low IS NULL THEN 'INSUFFICIENT_DATA'
         WHEN ci_low > 0 AND NOT guardrail_breached THEN 'SHIP'
         ELSE 'DO_NOT_SHIP' END AS decision
FROM (
    SELECT
        scope,
        experiment_key,
        count(converted) FILTER (variant = 'control') AS control_n,
        count(*) FILTER (variant = 'control' AND converted) AS control_x,
        control_x / greatest(control_n, 1) AS control_rate,
        count(converted) FILTER (variant = 'treatment') AS treatment_n,
        count(*) FILTER (variant = 'treatment' AND converted) AS treatment_x,
        treatment_x / greatest(treatment_n, 1) AS treatment_rate,
        treatment_rate - control_rate AS uplift,
        uplift / nullif(control_rate, 0) AS rel_uplift,
        1.96 * sqrt(
            control_rate * (1 - control_rate) / nullif(control_n, 0)
            + treatment_rate * (1 - treatment_rate) / nullif(treatment_n, 0)
        ) AS margin,
        uplift - margin AS ci_low,
        uplift + margin AS ci_high,
        count(order_id) FILTER (variant = 'control') AS control_orders,
        avg(revenue) FILTER (variant = 'control') AS control_aov,
        count(order_id) FILTER (variant = 'treatment') AS treatment_orders,
        avg(revenue) FILTER (variant = 'treatment') AS treatment_aov,
        (treatment_aov - control_aov) / nullif(control_aov, 0) AS aov_change,
        coalesce(aov_change < -0.02, false) AS guardrail_breached
    FROM evidence
    GROUP BY scope, experiment_key
)
