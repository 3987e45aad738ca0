-- First five feature rows by window id.
SELECT * FROM motion_features ORDER BY window_id LIMIT 5
