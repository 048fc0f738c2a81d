-- uses: checkout_starters
WITH arms AS (SELECT * FROM checkout_starters WHERE variant IN ('control', 'treatment'))
SELECT
    * EXCLUDE (p, q, margin),
    q - p AS uplift,
    q - p - margin AS ci_low,
    q - p + margin AS ci_high
FROM (
    SELECT
        d.day,
        count(*) FILTER (variant = 'control') AS control_n,
        count(*) FILTER (variant = 'control' AND converted) AS control_x,
        count(*) FILTER (variant = 'treatment') AS treatment_n,
        count(*) FILTER (variant = 'treatment' AND converted) AS treatment_x,
        control_x / greatest(control_n, 1) AS p,
        treatment_x / greatest(treatment_n, 1) AS q,
        1.96 * sqrt(p * (1 - p) / nullif(control_n, 0) + q * (1 - q) / nullif(treatment_n, 0))
            AS margin
    FROM (SELECT DISTINCT day FROM arms) AS d
    JOIN arms ON arms.day <= d.day
    GROUP BY d.day
)
