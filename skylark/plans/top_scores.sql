-- Best five distinct recorded games.
SELECT rank::INTEGER AS rank, time_stamp, name, score, date FROM (
    SELECT *, row_number() OVER (ORDER BY score DESC, time_stamp, name, date NULLS LAST) AS rank
    FROM (SELECT DISTINCT * FROM score_history)
) WHERE rank <= 5
