from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from skylark.operators import proximity, scores, telemetry
from skylark.plans import scores as score_plans
SCORE_JOBS = ["parse_score_messages", "latest_scores", "top_scores", "top_scores_by_name", "daily_top_scores",
              "latest_max_score", "score_history_rollup"]


T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
GAME_SCHEMA = ("event_id long, player string, client_seq long, ts timestamp, kind string, x double, y double, "
               "points long, level int, ingest_ts timestamp")


def one_game(spark, player="ana", seq_offset=0):
    script = [(0.0, "start", None, None, None), (0.4, "coin", None, None, 1), (1.2, "move", 368.0, 500.0, None),
              (1.5, "shot", 400.0, 500.0, None), (1.9, "kill", None, None, 1), (2.5, "shot", 420.0, 480.0, None),
              (3.2, "shot", 430.0, 470.0, None), (3.4, "kill", None, None, 2), (3.6, "death", None, None, None)]
    rows = []
    for i, (sec, kind, x, y, pts) in enumerate(script):
        ts = T0 + dt.timedelta(seconds=sec)
        rows.append((seq_offset + i, player, seq_offset + i * 10, ts, kind, x, y, pts, 1, ts))
    return spark.createDataFrame(rows, GAME_SCHEMA)


def test_worked_game_features_ticks_and_scores(spark):
    ev = telemetry.assign_games(one_game(spark))
    tk = [(r.tick, r.x, r.y, r.shots) for r in telemetry.ticks(ev).orderBy("tick").collect()]
    assert tk == [(1, 0.0, 0.0, 0), (2, 400.0, 500.0, 1), (3, 420.0, 480.0, 1)]
    f = telemetry.session_features(ev).first()
    assert (f.avg_x, f.avg_y, f.coins, f.kills, f.shots, f.avg_shots, f.misses) == \
        (273.33, 326.67, 1, 2, 3, 0.67, 1)
    running = telemetry.running_score(ev)
    assert [r.score for r in running.where("kind IN ('coin', 'kill')").orderBy("client_seq").collect()] == [1, 2, 4]
    assert [r.score for r in telemetry.score_updates(running).orderBy("client_seq").collect()] == [2, 4]


def test_sessionize_markers_across_scan_buckets(spark):
    # A start interrupts an unfinished game; a death ends one; events after it open the next.
    kinds = ["move", "shot", "start", "move", "death", "move", "Kill", "start", "death", "shot"]
    rows = [(i, "bo", i * 100, T0 + dt.timedelta(seconds=i), k, 1.0, 1.0, None, 1, T0) for i, k in enumerate(kinds)]
    ev = spark.createDataFrame(rows + rows[:3], GAME_SCHEMA)
    for width in (1 << 32, 150, 1):
        got = telemetry.games(telemetry.assign_games(ev, seq_bucket=width)).orderBy("game_no").collect()
        assert [(r.game_no, r.n_events, r.finished) for r in got] == \
            [(1, 2, False), (2, 3, True), (3, 1, False), (4, 2, True), (5, 1, False)], width


def test_leaderboard_worked_example(spark):
    msgs = [("ana: 9",), ("bob: 5",), ("cy: 5",), ("di: 7",), ("ana: 1",)]
    feed = spark.createDataFrame([(i, "/scores", v, T0 + dt.timedelta(seconds=i)) for i, (v,) in enumerate(msgs)],
                                 "offset long, topic string, value string, arrival_ts timestamp")
    good = scores.parse_score_messages(feed).where("ok")
    board = [(r.rank, r.name, r.score) for r in scores.leaderboard(scores.latest_scores(good)).collect()]
    assert board == [(1, "di", 7), (2, "bob", 5), (3, "cy", 5)]


def test_score_parsing_rules(spark):
    values = ["b'bob: 12'", "bob:12", "b'a:b:1'", ":3", "x: 1.5", "y:  7 ", "b'", None, "z:-4", "b'bob:1'"]
    feed = spark.createDataFrame([(i, "/scores/r", v, T0) for i, v in enumerate(values)],
                                 "offset long, topic string, value string, arrival_ts timestamp")
    got = {r.offset: (r.name, r.score, r.ok) for r in scores.parse_score_messages(feed).collect()}
    assert got[0] == ("bob", 12, True) and got[1] == ("bob", 12, True)
    assert not got[2][2] and not got[3][2] and not got[4][2] and not got[6][2] and not got[7][2]
    assert got[5] == ("y", 7, True) and got[8] == ("z", -4, True) and got[9] == ("bob", 1, True)


def test_top_scores_worked_example(spark):
    hist = spark.createDataFrame([(1, "ana", 9, None), (2, "bob", 9, None), (3, "ana", 12, None)],
                                 "time_stamp long, name string, score long, date date")
    assert [(r.time_stamp, r.name, r.score) for r in scores.top_scores(hist, 2).orderBy("rank").collect()] == \
        [(3, "ana", 12), (1, "ana", 9)]
    latest = scores.latest_max_score(spark.createDataFrame([(1, "a", 9), (2, "a", 9), (3, "a", 4)],
                                                           "time_stamp long, name string, score long")).first()
    assert (latest.time_stamp, latest.score) == (2, 9)


@pytest.mark.parametrize("second,expected", [((51.0, 0.0, 64.0), True), ((52.0, 0.0, 64.0), False),
                                             ((32.0, 32.0, 32.0), True), ((0.0, 0.0, 32.0), False)])
def test_proximity_examples_and_brute_force(spark, second, expected):
    x, y, size = second
    pos = spark.createDataFrame([(1, 1, 1, "enemy", 0.0, 0.0, 64.0, 64.0), (1, 1, 2, "bullet", x, y, size, size)],
                                "session_id long, frame long, object_id long, kind string, x double, y double, "
                                "width double, height double")
    assert (proximity.proximity_hits(pos).count() == 1) is expected


def test_approx_daily_players_within_five_percent(spark, sf_small):
    est = {r.day: r.est_names for r in score_plans.approx_daily_players(spark, sf_small).collect()}
    good = scores.parse_score_messages(spark.read.parquet(f"{sf_small}/score_feed.parquet")).where("ok")
    exact = {r.day: r.n for r in good.groupBy(F.to_date("arrival_ts").alias("day"))
             .agg(F.count_distinct("name").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_tick_positions_follow_client_seq_and_keep_gaps(spark):
    at = lambda second: T0 + dt.timedelta(seconds=second)
    rows = [(1, " ana", 1, at(0), "start", None, None, None, 1, T0), (2, " ana", 2, at(-1), "shot", 9.0, 9.0, None, 1, T0),
            (3, " ana", 3, at(0.9), "move", 1.0, 1.0, None, 1, T0), (4, " ana", 4, at(0.5), "move", 2.0, 2.0, None, 1, T0),
            (5, " ana", 5, at(1.5), "shot", None, None, None, 1, T0), (6, " ana", 6, at(2.1), "death", None, None, None, 1, T0)]
    ev = telemetry.assign_games(spark.createDataFrame(rows, GAME_SCHEMA))
    got = [(r.tick, r.x, r.y, r.shots) for r in telemetry.ticks(ev).orderBy("tick").collect()]
    assert got == [(1, 2.0, 2.0, 0), (2, None, None, 1)]


def test_csv_keeps_outer_spaces_and_quotes(spark, scratch_dir):
    from skylark.sources.sinks import append_csv, read_csv
    names = [" ana", "ana ", 'a "b" c', "back\\slash", "a,b", None]
    df = spark.createDataFrame([(n, 1) for n in names], "player string, game_no int")
    append_csv(df, scratch_dir + "/csv")
    assert {r.player for r in read_csv(spark, scratch_dir + "/csv", df.schema).collect()} == set(names)


def test_collisions_equal_brute_force_with_one_huge_object(spark):
    import random
    rng = random.Random(7)
    rows = [(1, f, i, "bullet" if i % 3 == 0 else "ship", rng.uniform(-90, 90), rng.uniform(-90, 90),
             float(rng.choice([0, 1, 4, 30])), float(rng.choice([0, 2, 8, 33]))) for f in range(3) for i in range(150)]
    rows += [(1, 0, 900, "ship", -3000.0, -2500.0, 3000.0, 2500.0), (1, 1, 901, "bullet", -2000.0, -2100.0, 2048.0, 2048.0)]
    expected = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[3] == "bullet" and b[3] != "bullet":
                gap = ((a[4] + a[6] - b[4] - b[6]) ** 2 + (a[5] + a[7] - b[5] - b[7]) ** 2) ** 0.5
                if gap < (a[6] + a[7] + b[6] + b[7]) / 5:
                    expected.add((a[1], a[2], b[2]))
    table = spark.createDataFrame(rows, "session_id long, frame long, object_id long, kind string, x double, y double, width double, height double")
    got = [(r.frame, r.bullet_id, r.object_id) for r in proximity.proximity_hits(table).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


POSITIONS = "session_id long, frame long, object_id long, kind string, x double, y double, width double, height double"


def test_a_fast_bullet_hits_what_it_jumps_over(spark):
    rows = [(1, 1, 1, "enemy", 0.0, 0.0, 64.0, 64.0), (1, 1, 2, "bullet", 32.0, 132.0, 32.0, 32.0),
            (1, 5, 1, "enemy", 0.0, 0.0, 64.0, 64.0), (1, 5, 2, "bullet", 32.0, -68.0, 32.0, 32.0)]
    positions = spark.createDataFrame(rows, POSITIONS)
    assert [tuple(r) for r in proximity.hits_between_frames(positions).collect()] == [(1, 1, 5, 2, 1, "enemy", 0.0, False)]
    assert proximity.proximity_hits(positions).count() == 0


def test_ways_are_found_once_and_skip_incomplete_rows(spark):
    """Rows without a key or a position, and copies, change nothing; ways and cells are not shuffled again for each use."""
    rows = [(1, 1, 1, "enemy", 0.0, 0.0, 64.0, 64.0), (1, 1, 2, "bullet", 32.0, 132.0, 32.0, 32.0),
            (1, 5, 1, "enemy", 0.0, 0.0, 64.0, 64.0), (1, 5, 2, "bullet", 32.0, -68.0, 32.0, 32.0)]
    odd = [(1, f, *row) for f in (1, 5) for row in [(None, "bullet", 0.0, 0.0, 32.0, 32.0), (3, "bullet", None, 0.0, 32.0, 32.0),
                                                    (4, None, 0.0, 0.0, 32.0, 32.0), (5, "enemy", 0.0, 0.0, None, 32.0)]]
    odd += [(None, 1, 1, "enemy", 0.0, 0.0, 64.0, 64.0), (1, None, 2, "bullet", 0.0, 0.0, 32.0, 32.0)]
    found = proximity.hits_between_frames(spark.createDataFrame(rows + odd + rows, POSITIONS))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 5, 2, 1, "enemy", 0.0, False)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") <= 3 and "Window" not in plan
    nothing = proximity.hits_between_frames(spark.createDataFrame(rows[:2], POSITIONS))
    assert nothing.count() == 0


def test_path_hits_equal_brute_force(spark):
    """Objects of very different sizes and speeds; some change kind or size, some are missing in a frame."""
    draw = random.Random(9)
    rows = []
    for frame in (0, 1, 2, 7):
        for i in range(40):
            if draw.random() < 0.9:
                size = draw.choice([0.0, 0.5, 32.0, 64.0, 3000.0]) if i % 7 == 0 else 32.0
                reach = draw.choice([10, 300, 300, 1e7 if i == 3 else 300])
                rows.append((i % 2, frame, i, "bullet" if i % 3 == 0 and not (i == 9 and frame == 1) else "enemy",
                             draw.uniform(-reach, reach), draw.uniform(-reach, reach), size, size))
    at = {(s, f, i): (k, x + w, y + h, w + h) for s, f, i, k, x, y, w, h in rows}
    expected = {}
    for (s, f, b), (kind, bx, by, bsize) in at.items():
        later = min((g for (t, g, _) in at if t == s and g > f), default=None)
        for i in range(40):
            if kind != "bullet" or not {(s, later, b), (s, f, i), (s, later, i)} <= at.keys() or at[s, f, i][0] == "bullet":
                continue
            _, ox, oy, osize = at[s, f, i]
            (lb, bx2, by2, bs2), (lo, ox2, oy2, os2) = at[s, later, b], at[s, later, i]
            rx, ry, qx, qy = bx - ox, by - oy, bx2 - ox2, by2 - oy2
            speed = (qx - rx) ** 2 + (qy - ry) ** 2
            t = max(0, min(1, -(rx * (qx - rx) + ry * (qy - ry)) / speed)) if speed else 0
            d = math.hypot(rx + (qx - rx) * t, ry + (qy - ry) * t)
            if d < (bsize + osize) / 5:
                seen = math.hypot(rx, ry) < (bsize + osize) / 5 or (lb == "bullet" != lo and math.hypot(qx, qy) < (bs2 + os2) / 5)
                expected[s, f, later, b, i] = (d, seen)
    got = proximity.hits_between_frames(spark.createDataFrame(rows + rows[:5], POSITIONS)).collect()
    assert len(got) == len(expected) > 20 and any(not seen for _, seen in expected.values())
    for r in got:
        d, seen = expected[r.session_id, r.frame, r.next_frame, r.bullet_id, r.object_id]
        assert r.distance == pytest.approx(d, abs=2e-6) and r.seen == seen
