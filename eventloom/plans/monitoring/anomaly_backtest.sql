-- uses: arm_days
SELECT
    *,
    CASE WHEN starters < min_starters THEN NULL
         WHEN round(abs(z_score), 9) >= 4 THEN 'high'
         WHEN round(abs(z_score), 9) >= 3 THEN 'medium' END AS severity
FROM (
    SELECT
        t.min_starters, t.day, t.variant, t.starters, t.rate,
        count(b.rate) AS baseline_days,
        CASE WHEN count(DISTINCT b.rate) > 1
             THEN (t.rate - avg(b.rate)) / stddev_pop(b.rate) END AS z_score
    FROM (SELECT unnest([200, 10]) AS min_starters, * FROM arm_days) AS t
    LEFT JOIN arm_days AS b
        ON b.variant = t.variant
        AND b.day BETWEEN t.day - 44 AND t.day - 1
        AND b.starters >= t.min_starters
    GROUP BY t.min_starters, t.day, t.variant, t.starters, t.rate
)
