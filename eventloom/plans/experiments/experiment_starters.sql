-- The checkout starters of each experiment key, from that key's events alone.
-- uses: labelled_events
SELECT
    experiment_key, user_id, variant,
    coalesce(first_purchase >= anchor AND first_purchase < anchor + INTERVAL 24 HOUR, false)
        AS converted
FROM (
    SELECT
        experiment_key, user_id, variant,
        min(event_ts) FILTER (event_name = 'checkout_started') AS anchor,
        min(min(event_ts) FILTER (event_name = 'purchase_completed'))
            OVER (PARTITION BY experiment_key, user_id) AS first_purchase
    FROM labelled_events
    GROUP BY experiment_key, user_id, variant, day
)
WHERE anchor IS NOT NULL
