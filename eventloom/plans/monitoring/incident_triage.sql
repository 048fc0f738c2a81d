-- uses: known_names, hourly_event_mix
WITH missing AS (
    SELECT event_name, TIMESTAMP '2025-06-27 21:00:00' + to_hours(unnest(range(47))) AS hour
    FROM known_names
    EXCEPT
    SELECT event_name, hour FROM hourly_event_mix
)
SELECT
    n.event_name,
    max(event_ts) AS last_event_ts,
    (epoch_us(TIMESTAMP '2025-06-29 20:30:00') - epoch_us(last_event_ts)) / 3.6e9 AS lag_hours,
    coalesce(lag_hours > 24, true) AS is_late,
    count(*) FILTER (event_ts >= '2025-06-27 20:30:00') AS events_48h,
    (SELECT count(*) FROM missing WHERE missing.event_name = n.event_name) AS empty_hours,
    (SELECT min(hour) FROM missing WHERE missing.event_name = n.event_name) AS first_missing_hour
FROM known_names AS n
LEFT JOIN stored_events USING (event_name)
GROUP BY n.event_name
