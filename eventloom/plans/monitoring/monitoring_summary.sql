-- uses: raised_alerts
SELECT
    run_name, max_event_ts, lag_hours, threshold_hours, status,
    ARRAY(
        SELECT struct_pack(variant, day, users_started_checkout, rate, mean_rate, std_rate, z_score)
        FROM latest_zscores AS z
        WHERE z.first_day = s.first_day AND z.min_starters = s.min_starters
        ORDER BY variant
    ) AS anomaly,
    ARRAY(
        SELECT struct_pack(alert_type, severity, message)
        FROM raised_alerts AS a
        WHERE a.run_name = s.run_name
        ORDER BY list_position(['store', 'control', 'treatment'], subject)
    ) AS alerts
FROM monitor_settings AS s
JOIN freshness USING (as_of)
