-- Starters and conversion rate per arm and day.
-- uses: checkout_starters
SELECT day, variant, count(*) AS starters, avg(converted::INTEGER) AS rate
FROM checkout_starters
WHERE variant IN ('control', 'treatment')
GROUP BY day, variant
