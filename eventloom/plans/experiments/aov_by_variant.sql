-- uses: order_events
SELECT variant, sum(revenue)::DOUBLE / count(revenue) AS aov, count(*) AS orders
FROM order_events
GROUP BY variant
HAVING variant IN ('control', 'treatment')
