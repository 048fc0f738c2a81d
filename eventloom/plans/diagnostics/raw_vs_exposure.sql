-- uses: labelled_events
SELECT
    day,
    count(*) FILTER (event_ts >= '2025-06-27 20:30:00') AS raw_events,
    count(DISTINCT (variant, user_id)) AS exposed
FROM labelled_events
WHERE day >= '2025-06-27'
GROUP BY day
