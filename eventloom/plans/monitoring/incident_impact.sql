-- uses: typed_events
WITH needs (kpi, event_name) AS (
    VALUES ('activation', 'app_open'), ('activation', 'signup_completed'), ('retention', 'app_open'),
           ('conversion', 'checkout_started'), ('conversion', 'purchase_completed'),
           ('revenue', 'purchase_completed')
),
hours AS (
    SELECT unnest(range(min(event_ts)::DATE, TIMESTAMP '2025-06-30', INTERVAL 1 HOUR)) AS hour
    FROM typed_events
),
counted AS (
    SELECT
        hours.hour,
        names.event_name,
        count(e.event_id) AS events,
        count(e.event_id) FILTER (order_id IS NULL OR revenue IS NULL) AS unusable
    FROM hours
    CROSS JOIN (SELECT DISTINCT event_name FROM needs) AS names
    LEFT JOIN typed_events AS e
        ON e.event_name = names.event_name AND date_trunc('hour', e.event_ts) = hours.hour
    GROUP BY ALL
),
expected AS (
    SELECT
        *,
        CASE WHEN events = 0 AND hour < '2025-06-29 20:00' THEN avg(events) OVER (
            PARTITION BY event_name, hour::TIME ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) END AS due,
        sum(events) OVER (PARTITION BY event_name ORDER BY hour) AS run
    FROM counted
),
daily AS (
    SELECT
        hour::DATE AS day,
        kpi,
        event_name,
        sum(events)::BIGINT AS events,
        coalesce(sum(due) FILTER (round(run_due, 9) >= 8), 0) AS missing,
        coalesce(sum(unusable) FILTER (kpi = 'revenue'), 0)::BIGINT AS unusable
    FROM (SELECT *, sum(due) OVER (PARTITION BY event_name, run) AS run_due FROM expected)
    JOIN needs USING (event_name)
    GROUP BY ALL
)
SELECT *, round(missing + unusable, 9) >= greatest(5, round((events + missing) / 10, 9)) AS affected
FROM daily
