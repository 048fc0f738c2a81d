-- uses: csv_records
SELECT file_id, line_no, unnest(rules) AS rule, event_id FROM csv_records
UNION ALL
SELECT file_id, line_no, 'duplicate_id', event_id
FROM csv_records
WHERE has_uuid
QUALIFY count(*) OVER (PARTITION BY file_id, lower(event_id)) > 1
