-- An export read back is the store itself.
-- uses: stored_events
SELECT * FROM stored_events
