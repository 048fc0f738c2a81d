-- uses: payload_objects, payload_values
SELECT event_id, 'name_style' AS rule, '' AS property
FROM stored_events WHERE NOT regexp_full_match(event_name, '[a-z][a-z0-9]*(_[a-z0-9]+)*')
UNION
SELECT event_id, 'unknown_event', '' FROM stored_events ANTI JOIN tracking_plan USING (event_name)
UNION
SELECT event_id, 'not_object', '' FROM stored_events ANTI JOIN payload_objects USING (event_id)
UNION
SELECT event_id, 'key_style', key
FROM payload_values WHERE NOT regexp_full_match(key, '[a-z][a-z0-9]*(_[a-z0-9]+)*')
UNION
SELECT
    e.event_id,
    CASE WHEN v.text IS NULL THEN CASE WHEN p.is_required THEN 'missing' END
         WHEN p.value_type = 'numeric' AND v.amount IS NULL THEN 'bad_type'
         WHEN p.value_type = 'int' AND v.whole IS NULL THEN 'bad_type'
         WHEN p.value_type = 'enum' AND list_contains(p.allowed_values, v.text) IS NOT TRUE
         THEN 'bad_value' END AS rule,
    p.property
FROM payload_objects AS e
JOIN tracking_plan AS p USING (event_name)
LEFT JOIN payload_values AS v ON v.event_id = e.event_id AND v.key = p.property
WHERE rule IS NOT NULL
