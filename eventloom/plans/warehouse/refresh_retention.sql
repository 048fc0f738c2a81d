-- uses: retention_cohort, retention_cohort_over_merged_events
SELECT new.*, coalesce(old.users_in_cohort, 0) AS users_before
FROM retention_cohort_over_merged_events AS new
LEFT JOIN retention_cohort AS old USING (cohort_day, variant)
