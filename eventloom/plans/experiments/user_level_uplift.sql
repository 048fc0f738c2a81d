-- uses: experiment_exposures
WITH units AS (
    SELECT experiment_key, first_variant AS arm, EXISTS (
        SELECT 1 FROM stored_events AS e
        WHERE e.user_id = x.user_id
          AND e.event_name = 'purchase_completed'
          AND e.event_ts >= x.first_exposure_ts
    ) AS bought
    FROM experiment_exposures AS x
    WHERE NOT crossed
)
SELECT * EXCLUDE (margin), uplift - margin AS ci_low, uplift + margin AS ci_high
FROM (
    SELECT
        experiment_key,
        count(*) FILTER (arm = 'control') AS control_users,
        count(*) FILTER (arm = 'control' AND bought) AS control_buyers,
        control_buyers / greatest(control_users, 1) AS control_rate,
        count(*) FILTER (arm = 'treatment') AS treatment_users,
        count(*) FILTER (arm = 'treatment' AND bought) AS treatment_buyers,
        treatment_buyers / greatest(treatment_users, 1) AS treatment_rate,
        treatment_rate - control_rate AS uplift,
        1.96 * sqrt(
            control_rate * (1 - control_rate) / nullif(control_users, 0)
            + treatment_rate * (1 - treatment_rate) / nullif(treatment_users, 0)
        ) AS margin
    FROM units
    GROUP BY experiment_key
)
