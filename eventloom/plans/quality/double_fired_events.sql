SELECT
    event_id,
    lag(event_id) OVER copies AS previous_event_id,
    event_name,
    epoch_us(event_ts) - epoch_us(lag(event_ts) OVER copies) AS gap_micros
FROM raw_events
WINDOW copies AS (
    PARTITION BY user_id, session_id, event_name, properties ORDER BY event_ts, event_id
)
QUALIFY gap_micros <= 1000000
