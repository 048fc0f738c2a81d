-- uses: stored_events
WITH breaks AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
            AS after_break
    FROM stored_events
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM breaks
)
SELECT
    user_id,
    min(event_ts) AS started_at,
    max(event_ts) AS ended_at,
    count(*) AS events,
    count(DISTINCT session_id) AS session_ids,
    count(*) FILTER (event_name = 'purchase_completed') AS purchases
FROM numbered
GROUP BY user_id, visit
