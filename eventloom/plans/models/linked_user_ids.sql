-- uses: stored_events
WITH RECURSIVE sightings AS (
    SELECT DISTINCT user_id, session_id FROM stored_events WHERE session_id <> ''
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM sightings AS a
    JOIN sightings AS b USING (session_id)
),
reachable AS (
    SELECT DISTINCT user_id, user_id AS peer FROM stored_events
    UNION
    SELECT user_id, other FROM reachable JOIN links ON one = peer
),
arms AS (
    SELECT
        user_id AS peer,
        count(*) FILTER (variant = 'control') > 0 AS in_control,
        count(*) FILTER (variant = 'treatment') > 0 AS in_treatment
    FROM stored_events
    GROUP BY user_id
)
SELECT
    user_id,
    min(peer) AS person_id,
    count(*) AS linked_ids,
    bool_or(in_control)::BIGINT + bool_or(in_treatment)::BIGINT AS arms_seen
FROM reachable
JOIN arms USING (peer)
GROUP BY user_id
