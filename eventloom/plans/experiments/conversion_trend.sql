-- uses: conversion_daily
SELECT
    event_day::DATE AS day,
    * EXCLUDE (event_day) RENAME (checkout_to_purchase_rate_24h AS rate)
FROM conversion_daily
WHERE event_day >= '2025-05-31'
