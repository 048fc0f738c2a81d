WITH waits AS (
    SELECT r.run_id, (epoch_us(r.ended_at) - epoch_us(e.event_ts)) / 3.6e9 AS hours
    FROM raw_events AS e
    JOIN run_log AS r ON r.max_event_ts >= e.event_ts
    WHERE r.status = 'SUCCESS' AND r.ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY r.ended_at, r.run_id) = 1
)
SELECT
    r.run_id,
    r.status,
    count(hours) AS events_covered,
    avg(hours) AS mean_wait_hours,
    max(hours) AS max_wait_hours,
    (SELECT count(*) FROM alert_log AS a WHERE a.run_id = r.run_id) AS alerts,
    (SELECT count(*) FROM alert_log AS a WHERE a.run_id = r.run_id AND a.severity = 'high')
        AS high_alerts
FROM run_log AS r
LEFT JOIN waits USING (run_id)
GROUP BY r.run_id, r.status
