-- uses: raised_alerts
WITH started (number, run_name, status) AS (
    VALUES (1, 'default', 'SUCCESS'), (2, 'sensitive', 'SUCCESS'), (3, 'default', 'FAILED')
)
SELECT
    run_id,
    started_at::TIMESTAMP AS started_at,
    status,
    max_event_ts::TIMESTAMP AS max_event_ts,
    count(alert_id) AS alerts,
    count(*) FILTER (severity = 'high') AS high_alerts
FROM run_log
LEFT JOIN alert_log USING (run_id)
GROUP BY ALL
UNION ALL
SELECT
    '00000000-0000-4000-8000-00000000000' || number,
    as_of,
    status,
    (SELECT max(event_ts) FROM stored_events WHERE status = 'SUCCESS'),
    count(severity),
    count(*) FILTER (severity = 'high')
FROM started
JOIN monitor_settings USING (run_name)
LEFT JOIN raised_alerts ON raised_alerts.run_name = started.run_name AND status = 'SUCCESS'
GROUP BY number, as_of, status
