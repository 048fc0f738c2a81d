-- The feed's distinct deliveries, and whether each is valid.
SELECT DISTINCT
    * REPLACE (
        timezone('UTC', received_at) AS received_at,
        lower(event_id) AS event_id,
        timezone('UTC', event_ts) AS event_ts
    ),
    coalesce(
        regexp_full_match(event_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
        AND event_ts IS NOT NULL
        AND user_id IS NOT NULL
        AND session_id IS NOT NULL
        AND event_name IS NOT NULL
        AND json_valid(properties)
        AND NOT regexp_matches(
            regexp_replace(properties, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
        false
    ) AS is_valid
FROM event_feed
