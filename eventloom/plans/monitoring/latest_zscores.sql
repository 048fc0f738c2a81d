-- Each arm's score on the latest day, for each first day and minimum day size that a query uses.
-- uses: arm_days
WITH settings (first_day, min_starters) AS (
    VALUES (DATE '2025-05-16', 200), (DATE '2025-05-16', 10), (DATE '2025-05-19', 10)
)
SELECT
    s.first_day,
    s.min_starters,
    t.variant,
    t.day,
    t.starters AS users_started_checkout,
    t.rate,
    count(b.rate) AS baseline_days,
    avg(b.rate) AS mean_rate,
    CASE WHEN count(DISTINCT b.rate) = 1 THEN 0 ELSE stddev_pop(b.rate) END AS std_rate,
    (t.rate - mean_rate) / nullif(std_rate, 0) AS z_score
FROM settings AS s
JOIN (FROM arm_days QUALIFY rank() OVER (ORDER BY day DESC) = 1) AS t ON t.day >= s.first_day
LEFT JOIN arm_days AS b
    ON b.variant = t.variant
    AND b.day BETWEEN s.first_day AND t.day - 1
    AND b.starters >= s.min_starters
GROUP BY s.first_day, s.min_starters, t.variant, t.day, t.starters, t.rate
