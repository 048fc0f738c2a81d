-- uses: conversion_daily, conversion_daily_over_merged_events
SELECT
    event_day,
    variant,
    coalesce(old.users_started_checkout, 0) AS starters_before,
    coalesce(old.users_purchased_24h, 0) AS converters_before,
    old.checkout_to_purchase_rate_24h AS rate_before,
    new.users_started_checkout AS starters_after,
    new.users_purchased_24h AS converters_after,
    new.checkout_to_purchase_rate_24h AS rate_after
FROM conversion_daily_over_merged_events AS new
LEFT JOIN conversion_daily AS old USING (event_day, variant)
WHERE starters_before <> starters_after OR converters_before <> converters_after
