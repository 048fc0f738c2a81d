-- uses: monitor_settings, latest_zscores
SELECT
    run_name,
    variant AS subject,
    'conversion_anomaly' AS alert_type,
    CASE WHEN abs(z_score) >= high_z THEN 'high' ELSE 'medium' END AS severity,
    z_score AS measure,
    printf('Anomaly %s: %s conversion z=%.2f on %s', upper(severity), variant, z_score, day::TEXT)
        AS message
FROM monitor_settings
JOIN latest_zscores USING (first_day, min_starters)
WHERE abs(z_score) >= z_threshold AND users_started_checkout >= min_starters
