-- One NAME: SCORE message on /scores per kill, carrying the running score.
WITH ev AS (
    SELECT DISTINCT * FROM game_events WHERE kind IN ('start', 'move', 'shot', 'kill', 'coin', 'death')
),
o AS (
    SELECT *, lag(kind) OVER (PARTITION BY player ORDER BY client_seq, event_id) AS prev_kind,
           row_number() OVER (PARTITION BY player ORDER BY client_seq, event_id) AS rn
    FROM ev
),
g AS (
    SELECT *, sum(CASE WHEN kind = 'start' OR rn = 1 OR prev_kind = 'death' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY player ORDER BY client_seq, event_id ROWS UNBOUNDED PRECEDING) AS game_no
    FROM o
),
games AS (
    SELECT player, game_no, first(ts ORDER BY client_seq, event_id) AS start_ts,
           max(ts) FILTER (WHERE kind = 'death') AS end_ts, count(*) AS n_events,
           bool_or(kind = 'death') AS finished,
           count(*) FILTER (WHERE kind = 'coin') AS coins, count(*) FILTER (WHERE kind = 'kill') AS kills,
           count(*) FILTER (WHERE kind = 'shot') AS shots,
           sum(CASE WHEN kind IN ('kill', 'coin') THEN coalesce(points, 0) ELSE 0 END) AS points
    FROM g GROUP BY player, game_no
),
r AS (
    SELECT player, game_no, client_seq, kind, ts,
           sum(CASE WHEN kind IN ('kill', 'coin') THEN coalesce(points, 0) ELSE 0 END)
               OVER (PARTITION BY player, game_no ORDER BY client_seq, event_id ROWS UNBOUNDED PRECEDING) AS score
    FROM g
)
SELECT player, client_seq, '/scores' AS topic, player || ': ' || CAST(score AS VARCHAR) AS value
FROM r WHERE kind = 'kill'
