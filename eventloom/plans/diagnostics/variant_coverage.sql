-- uses: checkout_starters
SELECT
    day,
    count(DISTINCT variant) AS variants,
    bool_or(variant = 'control') AS has_control,
    bool_or(variant = 'treatment') AS has_treatment
FROM checkout_starters
WHERE day >= '2025-06-22'
GROUP BY day
