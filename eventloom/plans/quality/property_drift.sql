-- uses: payload_objects, payload_values
SELECT
    v.event_name,
    v.key AS property,
    count(*) AS events,
    count(*) / any_value(objects) AS coverage,
    count(*) FILTER (type = 'VARCHAR') AS strings,
    count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (type = 'NULL') AS nulls,
    count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others,
    min(event_ts)::DATE AS first_day,
    max(event_ts)::DATE AS last_day,
    count(p.property) > 0 AS declared
FROM payload_values AS v
JOIN (SELECT event_name, count(*) AS objects FROM payload_objects GROUP BY ALL) USING (event_name)
LEFT JOIN tracking_plan AS p ON p.event_name = v.event_name AND p.property = v.key
GROUP BY v.event_name, v.key
