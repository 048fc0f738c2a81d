-- The alerts of both monitoring runs, without the ids that they get when stored.
-- uses: freshness_alerts, anomaly_alerts
SELECT run_name, subject, as_of AS created_at, alert_type, severity, measure, message
FROM (FROM freshness_alerts UNION ALL FROM anomaly_alerts)
JOIN monitor_settings USING (run_name)
