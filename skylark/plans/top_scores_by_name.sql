-- Each name's five best distinct recorded games.
SELECT name, rank::INTEGER AS rank, time_stamp, score FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC, time_stamp, date NULLS LAST) AS rank
    FROM (SELECT DISTINCT * FROM score_history)
) WHERE rank <= 5
