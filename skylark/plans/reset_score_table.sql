-- The recreated score table holds no rows.
SELECT * FROM score_history WHERE false
