-- uses: check_unique, check_accepted_values, check_expression
SELECT *, CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT 'stg_events' AS model, column_name, 'not_null' AS check_name, failures
    FROM (
        SELECT count(*) - count(COLUMNS('^(event_id|event_ts|user_id|session_id|event_name)$'))
        FROM stg_events
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_users', column_name, 'not_null', failures
    FROM (SELECT count(*) - count(COLUMNS('^(user_id|first_event_ts)$')) FROM stg_users)
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fct_orders', column_name, 'not_null', failures
    FROM (SELECT count(*) - count(COLUMNS('^(order_id|user_id|revenue)$')) FROM fct_orders)
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_events', 'event_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_events GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL
    SELECT 'stg_users', 'user_id', 'unique', count(*)
    FROM (SELECT 1 FROM stg_users GROUP BY user_id HAVING count(user_id) > 1)
    UNION ALL
    SELECT 'fct_orders', 'order_id', 'unique', count(*)
    FROM check_unique WHERE target = 'fct_orders.order_id'
    UNION ALL
    SELECT 'fct_orders', 'user_id', 'relationships', count(user_id)
    FROM fct_orders ANTI JOIN stg_users USING (user_id)
    UNION ALL
    SELECT model, column_name, 'accepted_values', count(target)
    FROM (
        VALUES ('stg_events', 'event_name'), ('stg_events', 'variant'), ('stg_users', 'variant')
    ) AS checked (model, column_name)
    LEFT JOIN check_accepted_values ON target = model || '.' || column_name
    GROUP BY model, column_name
    UNION ALL
    SELECT model, column_name, 'expression', count(target)
    FROM (
        VALUES ('stg_events', 'event_ts'), ('fct_orders', 'revenue'), ('fct_orders', 'items'),
               ('conversion_daily', 'checkout_to_purchase_rate_24h')
    ) AS checked (model, column_name)
    LEFT JOIN check_expression ON target = model || '.' || column_name
    GROUP BY model, column_name
)
