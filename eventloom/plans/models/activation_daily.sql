-- uses: labelled_events
SELECT
    day::TIMESTAMP AS event_day,
    variant,
    count(DISTINCT user_id) FILTER (event_name = 'app_open') AS users_opened,
    count(DISTINCT user_id) FILTER (event_name = 'signup_completed') AS users_signed_up,
    users_signed_up / nullif(users_opened, 0) AS activation_rate
FROM labelled_events
GROUP BY day, variant
HAVING users_opened + users_signed_up > 0
