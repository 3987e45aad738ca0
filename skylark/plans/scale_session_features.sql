-- The six clustering features standardised with the population SD (games with tick averages).
WITH sf AS (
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
fin AS (SELECT * FROM games WHERE finished),
grid AS (
    SELECT player, game_no, start_ts, tick, start_ts + to_microseconds(tick * 1000000) AS tick_ts
    FROM (SELECT player, game_no, start_ts,
                 unnest(generate_series(0, floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000)::BIGINT)) AS tick
          FROM fin WHERE epoch_us(end_ts) - epoch_us(start_ts) >= 1000000)
),
u AS (
    SELECT player, game_no, tick_ts AS t, CASE WHEN tick = 0 THEN -1 ELSE 1 END AS is_tick, NULL::BIGINT AS client_seq, NULL::BIGINT AS event_id,
           tick, tick_ts, NULL::STRUCT(seq BIGINT, id BIGINT, x DOUBLE, y DOUBLE) AS pos, 0 AS shot
    FROM grid
    UNION ALL
    SELECT player, game_no, ts, 0, client_seq, event_id, NULL, NULL, {'seq': client_seq, 'id': event_id, 'x': x, 'y': y},
           CASE WHEN kind = 'shot' THEN 1 ELSE 0 END
    FROM g WHERE kind IN ('move', 'shot')
),
c AS (
    SELECT *, max(pos) OVER w AS held, sum(shot) OVER w AS cum
    FROM u
    WINDOW w AS (PARTITION BY player, game_no ORDER BY t, is_tick, client_seq, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ticks AS (
    SELECT player, game_no, tick, tick_ts, CASE WHEN held IS NULL THEN 0.0 ELSE held.x END AS x, CASE WHEN held IS NULL THEN 0.0 ELSE held.y END AS y,
           (cum - lag(cum) OVER (PARTITION BY player, game_no ORDER BY tick))::BIGINT AS shots
    FROM c WHERE is_tick <> 0 QUALIFY tick > 0
),
m AS (SELECT player, game_no, avg(x) AS ax, avg(y) AS ay, avg(shots) AS ash FROM ticks GROUP BY ALL)
SELECT f.player, f.game_no,
       round(CAST(CAST(m.ax AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_x,
       round(CAST(CAST(m.ay AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_y,
       f.coins, f.kills, f.shots,
       round(CAST(CAST(m.ash AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS avg_shots,
       f.shots - f.kills AS misses
FROM fin f LEFT JOIN m USING (player, game_no)

),
c AS (SELECT * FROM sf WHERE avg_x IS NOT NULL AND avg_y IS NOT NULL AND avg_shots IS NOT NULL),
s AS (SELECT avg(avg_x) m1, stddev_pop(avg_x) s1, avg(avg_y) m2, stddev_pop(avg_y) s2, avg(coins) m3, stddev_pop(coins) s3,
             avg(kills) m4, stddev_pop(kills) s4, avg(avg_shots) m5, stddev_pop(avg_shots) s5,
             avg(misses) m6, stddev_pop(misses) s6 FROM c)
SELECT player, game_no,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (avg_x - m1) / s1 END AS avg_x,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (avg_y - m2) / s2 END AS avg_y,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (coins - m3) / s3 END AS coins,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (kills - m4) / s4 END AS kills,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (avg_shots - m5) / s5 END AS avg_shots,
       CASE WHEN s6 = 0 THEN 0.0 ELSE (misses - m6) / s6 END AS misses
FROM c, s
