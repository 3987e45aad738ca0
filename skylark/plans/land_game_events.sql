-- One row per distinct event_id.
SELECT DISTINCT * FROM game_events
