-- uses: daily_overview, daily_overview_over_loaded_events
SELECT 'built' AS stage, *, false AS stale FROM daily_overview
UNION ALL
SELECT 'loaded', *, (SELECT count(file_id) > 0 FROM loaded_events) FROM daily_overview
UNION ALL
SELECT 'rebuilt', *, false FROM daily_overview_over_loaded_events
