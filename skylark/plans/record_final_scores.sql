-- Score history plus positive final scores of finished games under keys not yet present.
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
finals AS (
    SELECT floor(epoch(end_ts))::BIGINT AS time_stamp, player AS name, points AS score,
           CAST(to_timestamp(floor(epoch(end_ts))) AT TIME ZONE 'UTC' AS DATE) AS date
    FROM games WHERE finished AND points > 0
),
new AS (SELECT time_stamp, name, max(score) AS score, first(date) AS date FROM finals GROUP BY time_stamp, name)
SELECT time_stamp, name, score, date FROM score_history
UNION ALL
SELECT n.time_stamp, n.name, n.score, n.date FROM new n
WHERE NOT EXISTS (SELECT 1 FROM score_history h WHERE h.time_stamp = n.time_stamp AND h.name = n.name)
