-- uses: cohort_members
SELECT
    cohort_day,
    variant,
    count(*) AS users_in_cohort,
    count(*) FILTER (list_contains(open_days, cohort_day + 1)) AS users_retained_d1,
    count(*) FILTER (list_contains(open_days, cohort_day + 7)) AS users_retained_d7,
    users_retained_d1 / users_in_cohort AS retention_d1,
    users_retained_d7 / users_in_cohort AS retention_d7
FROM cohort_members
GROUP BY cohort_day, variant
