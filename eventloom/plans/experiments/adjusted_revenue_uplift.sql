-- uses: experiment_exposures, fct_orders
WITH units AS (
    SELECT
        u.experiment_key,
        u.first_variant AS arm,
        coalesce(sum(o.revenue) FILTER (o.order_ts < u.first_exposure_ts), 0)::DOUBLE AS x,
        coalesce(sum(o.revenue) FILTER (o.order_ts >= u.first_exposure_ts), 0)::DOUBLE AS y
    FROM experiment_exposures AS u
    LEFT JOIN fct_orders AS o USING (user_id)
    WHERE NOT u.crossed
    GROUP BY u.experiment_key, u.user_id, u.first_variant
),
slopes AS (
    SELECT experiment_key, CASE WHEN min(x) = max(x) THEN 0 ELSE regr_slope(y, x) END AS theta
    FROM units
    GROUP BY experiment_key
),
adjusted AS (SELECT *, y - theta * x AS value FROM units JOIN slopes USING (experiment_key))
SELECT * EXCLUDE (margin), adjusted_uplift - margin AS ci_low, adjusted_uplift + margin AS ci_high
FROM (
    SELECT
        experiment_key,
        count(*) FILTER (arm = 'control') AS control_users,
        count(*) FILTER (arm = 'treatment') AS treatment_users,
        theta,
        avg(y) FILTER (arm = 'treatment') - avg(y) FILTER (arm = 'control') AS raw_uplift,
        avg(value) FILTER (arm = 'treatment') - avg(value) FILTER (arm = 'control')
            AS adjusted_uplift,
        1.96 * sqrt(
            var_samp(value) FILTER (arm = 'control') / control_users
            + var_samp(value) FILTER (arm = 'treatment') / treatment_users
        ) AS margin
    FROM adjusted
    GROUP BY experiment_key, theta
)
