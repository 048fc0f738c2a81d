-- uses: typed_events
SELECT
    user_id,
    min(event_ts) AS first_event_ts,
    min(event_ts) FILTER (event_name = 'app_open') AS first_app_open_ts,
    min(event_ts) FILTER (event_name = 'signup_completed') AS signup_completed_ts,
    max(country) AS country,
    max(experiment_key) AS experiment_key,
    max(variant) AS variant
FROM typed_events
GROUP BY user_id
