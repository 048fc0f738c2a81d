-- uses: loaded_events, load_violations
SELECT
    file_id,
    CASE WHEN count(is_bad) = 0 THEN 'ACCEPTED' ELSE 'REFUSED' END AS status,
    count(*) FILTER (line_no <> 1) AS records,
    count(is_bad) AS bad_records,
    CASE WHEN bad_records = 0 THEN records ELSE 0 END AS rows_loaded,
    (SELECT count(*) FROM loaded_events AS e WHERE e.file_id = l.file_id) AS rows_inserted,
    (SELECT max(event_ts) FROM loaded_events AS e WHERE coalesce(e.file_id <= l.file_id, true))
        AS max_event_ts
FROM csv_lines AS l
LEFT JOIN (SELECT DISTINCT file_id, line_no, true AS is_bad FROM load_violations)
    USING (file_id, line_no)
GROUP BY file_id
