-- Of the players who first played in a week, how many play in each later week.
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
active AS (SELECT DISTINCT player, CAST(date_trunc('week', start_ts) AS DATE) AS week FROM games),
cohorts AS (SELECT player, min(week) AS cohort_week FROM active GROUP BY player),
sizes AS (SELECT cohort_week, count(*) AS n_players FROM cohorts GROUP BY cohort_week),
grid AS (
    SELECT cohort_week, n_players,
           CAST(unnest(generate_series(0, CAST((SELECT max(week) FROM active) - cohort_week AS BIGINT) // 7)) AS INTEGER) AS weeks_later
    FROM sizes
),
seen AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n FROM active JOIN cohorts USING (player) GROUP BY ALL)
SELECT cohort_week, weeks_later, n_players, coalesce(n, 0) AS n_active, coalesce(n, 0) / n_players AS share
FROM grid LEFT JOIN seen USING (cohort_week, weeks_later)
