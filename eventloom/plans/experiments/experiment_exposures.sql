-- uses: stored_events
SELECT
    experiment_key,
    user_id,
    min(event_ts) AS first_exposure_ts,
    first(variant ORDER BY event_ts, event_id) AS first_variant,
    count(*) FILTER (variant = 'control') AS control_events,
    count(*) FILTER (variant = 'treatment') AS treatment_events,
    count(DISTINCT variant) = 2 AS crossed,
    count(*) OVER (PARTITION BY user_id) - 1 AS other_experiments
FROM stored_events
WHERE experiment_key <> '' AND variant IN ('control', 'treatment')
GROUP BY experiment_key, user_id
