-- uses: stored_events
SELECT
    *,
    (epoch_us(as_of) - epoch_us(max_event_ts)) / 3.6e9 AS lag_hours,
    24::DOUBLE AS threshold_hours,
    CASE WHEN lag_hours <= 24 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT
        TIMESTAMP '2025-06-29 20:30:00' + to_hours(unnest([0, 24, 72])) AS as_of,
        max(event_ts) AS max_event_ts
    FROM stored_events
)
