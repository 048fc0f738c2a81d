-- The store once the waiting CSV files are loaded.
-- uses: stored_events, read_events_csv, load_violations
SELECT *, NULL::BIGINT AS file_id FROM stored_events
UNION ALL BY NAME
SELECT *
FROM read_events_csv
ANTI JOIN load_violations USING (file_id)
ANTI JOIN stored_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_id) = 1
