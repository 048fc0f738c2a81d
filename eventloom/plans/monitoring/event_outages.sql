-- uses: known_names, stored_events
WITH counts AS (
    SELECT event_name, date_trunc('hour', event_ts) AS hour, count(*) AS events
    FROM stored_events
    GROUP BY ALL
),
silent AS (
    SELECT
        event_name,
        unnest(generate_series(min(hour), TIMESTAMP '2025-06-29 19:00:00', INTERVAL 1 HOUR)) AS hour
    FROM counts
    JOIN known_names USING (event_name)
    GROUP BY event_name
    EXCEPT
    SELECT event_name, hour FROM counts
),
islands AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY event_name ORDER BY hour)) AS island
    FROM silent
    LEFT JOIN (SELECT hour, sum(events) AS traffic FROM counts GROUP BY hour) USING (hour)
)
SELECT
    event_name,
    min(hour) AS first_hour,
    count(*) AS hours,
    max(hour) = '2025-06-29 19:00:00' AS ongoing,
    coalesce(sum(traffic), 0)::BIGINT AS other_events
FROM islands
GROUP BY event_name, island
HAVING count(*) >= 3
