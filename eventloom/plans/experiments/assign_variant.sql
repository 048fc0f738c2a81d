SELECT DISTINCT
    user_id,
    'new_checkout' AS experiment_key,
    ('0x' || left(md5('new_checkout:' || user_id), 8))::BIGINT AS bucket,
    CASE WHEN bucket < 2147483648 THEN 'treatment' ELSE 'control' END AS variant
FROM raw_events
