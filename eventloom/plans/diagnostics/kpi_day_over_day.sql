-- uses: kpi_history
WITH series AS (
    SELECT
        scope, day, label AS variant,
        sum(users_started_checkout) / sum(users_exposed) AS exposure_to_checkout,
        sum(users_purchased) / nullif(sum(users_started_checkout), 0) AS conversion,
        sum(revenue)::DECIMAL(28, 6) AS revenue
    FROM (
        SELECT unnest(['variant', 'overall']) AS scope, unnest([variant, 'all']) AS label, *
        FROM kpi_history
    )
    GROUP BY scope, day, label
)
SELECT
    t.*,
    100 * (t.exposure_to_checkout - y.exposure_to_checkout) AS exposure_to_checkout_change_pp,
    100 * (t.conversion - y.conversion) AS conversion_change_pp,
    (t.revenue - y.revenue)::DECIMAL(28, 6) AS revenue_change
FROM series AS t
LEFT JOIN series AS y ON y.scope = t.scope AND y.variant = t.variant AND y.day = t.day - 1
