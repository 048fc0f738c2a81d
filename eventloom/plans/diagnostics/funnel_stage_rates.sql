-- uses: kpi_history
SELECT
    * EXCLUDE (checkout_to_purchase_rate_24h, revenue),
    users_started_checkout / users_exposed AS exposure_to_checkout,
    checkout_to_purchase_rate_24h AS checkout_to_purchase
FROM kpi_history
WHERE day >= '2025-06-22'
