-- uses: cohort_members
SELECT
    cohort_day,
    variant,
    day_offset,
    count(*) AS users_in_cohort,
    count(*) FILTER (list_contains(open_days, cohort_day + day_offset)) AS users_retained,
    users_retained / users_in_cohort AS retention
FROM (SELECT *, unnest(generate_series(1, 28))::INTEGER AS day_offset FROM cohort_members)
WHERE cohort_day + day_offset <= DATE '2025-06-29'
GROUP BY cohort_day, variant, day_offset
