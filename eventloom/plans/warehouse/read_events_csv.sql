-- uses: csv_records
SELECT * EXCLUDE (line_no, has_uuid, rules) REPLACE (lower(event_id) AS event_id)
FROM csv_records
WHERE len(rules) = 0
