-- One row per user, variant and day with a checkout, and whether the first purchase followed it.
-- uses: labelled_events
SELECT
    user_id, variant, day,
    coalesce(first_purchase >= anchor AND first_purchase < anchor + INTERVAL 24 HOUR, false)
        AS converted
FROM (
    SELECT
        user_id, variant, day,
        min(event_ts) FILTER (event_name = 'checkout_started') AS anchor,
        min(min(event_ts) FILTER (event_name = 'purchase_completed'))
            OVER (PARTITION BY user_id) AS first_purchase
    FROM labelled_events
    GROUP BY user_id, variant, day
)
WHERE anchor IS NOT NULL
