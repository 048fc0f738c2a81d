-- uses: monitor_settings, freshness
SELECT
    run_name,
    'store' AS subject,
    'freshness' AS alert_type,
    'high' AS severity,
    lag_hours AS measure,
    coalesce(
        printf('Freshness FAIL: latest event is %.1fh old (threshold 24.0h)', lag_hours),
        'Freshness FAIL: no events found in raw.events (threshold 24.0h)'
    ) AS message
FROM monitor_settings
JOIN freshness USING (as_of)
WHERE status = 'FAIL'
