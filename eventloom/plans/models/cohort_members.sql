-- One row per user and variant they opened the app under, with all days on which they opened it.
-- uses: labelled_events
SELECT user_id, variant, min(day) AS cohort_day, any_value(open_days) AS open_days
FROM labelled_events
JOIN (
    SELECT user_id, list(DISTINCT day) AS open_days
    FROM labelled_events
    WHERE event_name = 'app_open'
    GROUP BY user_id
) USING (user_id)
WHERE event_name = 'app_open'
GROUP BY user_id, variant
