-- uses: experiment_exposures
SELECT
    experiment_key,
    count(*) FILTER (first_variant = 'control') AS control_users,
    count(*) FILTER (first_variant = 'treatment') AS treatment_users,
    treatment_users / count(*) AS treatment_share,
    pow(treatment_users - control_users, 2) / count(*) AS chi_square,
    chi_square > 10.828 AS mismatch,
    count(*) FILTER (crossed) AS crossed_users
FROM experiment_exposures
GROUP BY experiment_key
