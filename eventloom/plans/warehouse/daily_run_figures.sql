-- What a gated daily run and its rerun record, apart from their ids.
-- uses: load_audit, quality_suite_over_loaded_events, raised_alerts_over_loaded_events
-- uses: ship_decision_over_loaded_events
WITH runs AS (
    SELECT unnest([1, 2]) AS run_no, count(*) FILTER (status = 'FAIL') AS failed_checks
    FROM quality_suite_over_loaded_events
),
findings AS (
    SELECT
        (SELECT count(*) FROM raised_alerts_over_loaded_events WHERE run_name = 'default')
            AS alerts,
        uplift,
        decision
    FROM ship_decision_over_loaded_events
)
SELECT
    run_no,
    CASE WHEN decision IS NULL THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    (SELECT coalesce(sum(rows_loaded), 0) FROM load_audit)::BIGINT AS rows_loaded,
    (SELECT count(file_id) FROM loaded_events WHERE run_no = 1) AS rows_inserted,
    (SELECT count(*) FROM loaded_events) AS stored_events,
    (SELECT max(event_ts) FROM loaded_events) AS max_event_ts,
    failed_checks,
    findings.*
FROM runs
LEFT JOIN findings ON run_no = 2 OR failed_checks = 0
