-- uses: deliveries
SELECT
    received_at::DATE AS received_day,
    count(*) AS deliveries,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS over_1h,
    count(*) FILTER (delay > 86400) AS over_24h,
    count(DISTINCT event_ts::DATE) FILTER (event_ts::DATE < received_at::DATE) AS past_days_touched,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
    max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay FROM deliveries)
WHERE delay IS NOT NULL
GROUP BY received_day
