-- uses: kpi_history, kpi_day_over_day
SELECT
    DATE '2025-06-28' AS day,
    coalesce(sum(users_exposed), 0)::BIGINT AS users_exposed,
    coalesce(sum(revenue), 0)::DECIMAL(28, 6) AS revenue,
    sum(users_purchased) / nullif(sum(users_started_checkout), 0) AS conversion,
    max(checkout_to_purchase_rate_24h) FILTER (variant = 'control') AS control_conversion,
    max(checkout_to_purchase_rate_24h) FILTER (variant = 'treatment') AS treatment_conversion,
    (
        SELECT conversion_change_pp FROM kpi_day_over_day
        WHERE scope = 'overall' AND day = '2025-06-28'
    ) AS conversion_change_pp,
    (
        coalesce(sum(revenue), 0)
        - (SELECT coalesce(sum(revenue), 0) FROM kpi_history WHERE day = '2025-06-27')
    )::DECIMAL(28, 6) AS revenue_change,
    count(checkout_to_purchase_rate_24h) AS variants,
    (SELECT max(event_ts) FROM stored_events) AS max_event_ts
FROM kpi_history AS k
WHERE k.day = '2025-06-28'
