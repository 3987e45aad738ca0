-- Newest record holding the maximum score.
SELECT time_stamp, name, score FROM score_history WHERE score IS NOT NULL
ORDER BY score DESC, time_stamp DESC, name DESC LIMIT 1
