-- uses: checkout_starters
SELECT
    variant,
    count(*) AS starters,
    count(*) FILTER (converted) AS converters,
    converters / starters AS rate
FROM checkout_starters
WHERE variant IN ('control', 'treatment')
GROUP BY variant
