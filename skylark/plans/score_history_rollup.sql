-- Per name over distinct recorded games: count, best, mean, first/last time and the latest game's score.
SELECT name, count(*) AS n_games, max(score) AS best, avg(score) AS mean_score,
       min(time_stamp) AS first_time_stamp, max(time_stamp) AS last_time_stamp,
       first(score ORDER BY time_stamp DESC, score DESC) AS latest_score
FROM (SELECT DISTINCT * FROM score_history)
GROUP BY name
