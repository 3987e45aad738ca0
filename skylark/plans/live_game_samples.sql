-- Once-per-second held position and shots of every game, over events received at most 3 hours after their client time.
WITH ev AS (
    SELECT DISTINCT * FROM game_events WHERE ingest_ts <= ts + INTERVAL 3 HOUR AND kind IN ('start', 'move', 'shot', 'kill', 'coin', 'death')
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
spans AS (
    SELECT player, game_no, first(ts ORDER BY client_seq, event_id) AS start_ts,
           coalesce(max(ts) FILTER (WHERE kind = 'death'), max(ts)) AS end_ts
    FROM g GROUP BY player, game_no
),
grid AS (
    SELECT player, game_no, start_ts, tick, start_ts + to_microseconds(tick * 1000000) AS tick_ts
    FROM (SELECT player, game_no, start_ts,
                 unnest(generate_series(0, floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000)::BIGINT)) AS tick
          FROM spans WHERE epoch_us(end_ts) - epoch_us(start_ts) >= 1000000)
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
)
SELECT player, game_no, tick, tick_ts, x, y, shots FROM ticks
