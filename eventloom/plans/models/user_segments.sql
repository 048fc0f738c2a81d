-- One row per user and dimension, with the user's greatest value in it.
-- uses: typed_events
SELECT
    user_id,
    unnest(['referrer', 'platform', 'country']) AS dimension,
    coalesce(unnest([max(referrer), max(platform), max(country)]), 'unknown') AS segment
FROM typed_events
GROUP BY user_id
