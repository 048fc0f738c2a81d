-- uses: stg_users, stg_users_over_merged_events
SELECT
    new.*,
    CASE WHEN old.user_id IS NULL THEN 'inserted'
         WHEN old IS DISTINCT FROM new THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM stg_users_over_merged_events AS new
LEFT JOIN stg_users AS old ON old.user_id = new.user_id
