-- uses: labelled_events
SELECT
    day,
    name AS event_name,
    count(*) FILTER (NOT is_after) AS events_before,
    count(*) FILTER (is_after) AS events_after,
    count(*) FILTER (name <> old_name) AS renamed_to
FROM (
    SELECT
        day,
        event_name AS old_name,
        unnest([event_name, coalesce(fixed_name, event_name)]) AS name,
        unnest([false, true]) AS is_after
    FROM labelled_events
    LEFT JOIN name_fixes ON seen_name = event_name
)
GROUP BY day, name
