-- uses: tracking_violations
SELECT
    event_ts::DATE AS day,
    rule,
    count(*) AS violations,
    count(DISTINCT event_id) AS events,
    min(event_ts) AS first_seen_ts
FROM tracking_violations
JOIN stored_events USING (event_id)
GROUP BY day, rule
