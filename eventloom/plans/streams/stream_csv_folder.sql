-- uses: loaded_events
SELECT
    file_id,
    event_ts::DATE AS day,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    max(event_ts) AS max_event_ts
FROM loaded_events
WHERE file_id IS NOT NULL
GROUP BY file_id, day
