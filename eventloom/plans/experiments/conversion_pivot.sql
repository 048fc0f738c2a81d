-- uses: conversion_trend
SELECT
    day,
    max(rate) FILTER (variant = 'control') AS control_rate,
    max(rate) FILTER (variant = 'treatment') AS treatment_rate,
    max(rate) FILTER (variant = 'unknown') AS unknown_rate
FROM conversion_trend
GROUP BY day
