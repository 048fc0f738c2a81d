-- uses: hourly_event_mix
SELECT grid.hour, coalesce(events, 0) AS purchases
FROM (SELECT TIMESTAMP '2025-06-27 20:00:00' + to_hours(unnest(range(49))) AS hour) AS grid
LEFT JOIN hourly_event_mix AS mix ON mix.hour = grid.hour AND event_name = 'purchase_completed'
