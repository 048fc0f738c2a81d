-- uses: loaded_events
SELECT * FROM loaded_events
