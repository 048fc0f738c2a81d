-- uses: activation_daily, activation_daily_over_merged_events
SELECT
    new.*,
    CASE WHEN old.variant IS NULL THEN 'inserted'
         WHEN old IS DISTINCT FROM new THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM activation_daily_over_merged_events AS new
LEFT JOIN activation_daily AS old ON old.event_day = new.event_day AND old.variant = new.variant
