-- uses: stored_events
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS hour, event_name, count(*) AS events
FROM stored_events
WHERE event_ts >= '2025-06-27 20:30:00'
GROUP BY ALL
