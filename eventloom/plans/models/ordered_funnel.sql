-- uses: stored_events, stg_users
WITH RECURSIVE steps (step, event_name) AS (
    VALUES (1, 'app_open'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout_started'),
           (5, 'purchase_completed')
),
reached AS (
    SELECT user_id, coalesce(variant, 'unknown') AS variant, 1 AS step,
           first_app_open_ts AS started_at, first_app_open_ts AS reached_at
    FROM stg_users
    WHERE first_app_open_ts IS NOT NULL
    UNION ALL
    SELECT r.user_id, r.variant, s.step, r.started_at, min(e.event_ts)
    FROM reached AS r
    JOIN steps AS s ON s.step = r.step + 1
    JOIN stored_events AS e ON e.user_id = r.user_id AND e.event_name = s.event_name
    WHERE e.event_ts >= r.reached_at AND e.event_ts < r.started_at + INTERVAL 7 DAY
    GROUP BY r.user_id, r.variant, s.step, r.started_at
),
counts AS (
    SELECT r.variant, s.step, s.event_name, count(*) FILTER (r.step = s.step) AS users
    FROM reached AS r
    JOIN steps AS s ON s.step >= r.step
    GROUP BY r.variant, s.step, s.event_name
)
SELECT
    *,
    users / nullif(lag(users) OVER funnel, 0) AS rate_from_previous,
    users / first_value(users) OVER funnel AS rate_from_start
FROM counts
WINDOW funnel AS (PARTITION BY variant ORDER BY step)
