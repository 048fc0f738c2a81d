-- uses: conversion_daily_over_loaded_events, labelled_events_over_loaded_events
SELECT *
FROM conversion_daily_over_loaded_events
JOIN (
    SELECT day::TIMESTAMP AS event_day, variant, count(*) AS events
    FROM labelled_events_over_loaded_events
    GROUP BY ALL
) USING (event_day, variant)
