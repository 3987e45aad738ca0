"""Games put together from stretches of a live stream, and the state that joins the stretches."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from skylark.sources.event_hours import HOUR
from skylark.sources.tables import GAME_EVENTS
from skylark.streaming import live_samples

NOON = dt.datetime(2024, 3, 1, 12)


def random_events(n: int, seed: int) -> list[tuple]:
    """Made-up events of three players: whole games, games without a start or a death, and single events."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        kind = draw.choices(["start", "move", "shot", "kill", "coin", "death"], [2, 6, 3, 3, 1, 2])[0]
        at = NOON + dt.timedelta(seconds=i)
        rows.append((i, draw.choice("abc"), i, at, kind, float(i), 1.0, 2, 1, at))
    return rows


class Timers:
    """Stands in for the state of one key, and counts the rows read at once."""

    def __init__(self):
        self.rows, self.timers, self.largest_write = [], set(), 0

    def getListState(self, name, schema):
        return self

    def appendList(self, rows):
        self.rows += rows
        self.largest_write = max(self.largest_write, len(rows))

    def exists(self):
        return bool(self.rows)

    def get(self):
        return iter(self.rows)

    def clear(self):
        self.rows = []

    def registerTimer(self, at):
        self.timers.add(at)


def test_hours_are_numbered_where_their_events_lie(spark):
    """Copies of an event count once and are found without moving the events of an hour again."""
    rows = [r for r in random_events(60, 4) if r[1] == "a"]
    events = spark.createDataFrame(rows + rows[::3] + rows[:2], GAME_EVENTS).withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
    numbered = live_samples.number_in_hour(events.repartition(*HOUR))
    assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    inner, before, expected = 0, None, {}
    for event_id, _, _, _, kind, *_ in rows:
        inner += before is not None and (kind == "start" or before == "death")
        before, expected[event_id] = kind, inner
    got = numbered.collect()
    assert len(got) == len(rows) and {r.event_id: r.inner for r in got} == expected


def test_an_unfinished_game_is_sampled_up_to_its_last_event(spark, scratch_dir):
    at = lambda s: NOON + dt.timedelta(seconds=s)
    rows = [(1, "a", 1, at(0), "start", None, None, None, 1, at(0)), (2, "a", 2, at(1.5), "shot", 3.0, 4.0, None, 1, at(2)),
            (3, "a", 3, at(2.2), "move", 5.0, 6.0, None, 1, at(3))]
    live_samples.sample_batch(spark, spark.createDataFrame(rows, GAME_EVENTS), 0, scratch_dir)
    assert sorted((r.tick, r.x, r.shots) for r in live_samples.current_samples(spark, scratch_dir).collect()) == [(1, 0.0, 0), (2, 3.0, 1)]


def test_a_new_game_leaves_the_one_before_it_alone(spark, scratch_dir, monkeypatch):
    """A game that ran for hours is not sampled again when its player starts another one."""
    sampled, spans = [], live_samples.spans
    monkeypatch.setattr(live_samples, "spans", lambda games: (sampled.append(games.select("player", "game_no").distinct().count()), spans(games))[1])
    row = lambda i, hours, kind: (i, "a", i, NOON + dt.timedelta(hours=hours), kind, 1.0, 2.0, None, 1, NOON + dt.timedelta(hours=hours))
    for number, rows in enumerate([[row(1, 0, "start"), row(2, 5, "move")], [row(3, 30, "start"), row(4, 30.01, "shot")]]):
        live_samples.sample_batch(spark, spark.createDataFrame(rows, GAME_EVENTS), number, scratch_dir)
    assert sampled == [1, 1]
    counts = live_samples.current_samples(spark, scratch_dir).groupBy("game_no").count().collect()
    assert sorted(map(tuple, counts)) == [(1, 5 * 3600), (2, 36)]
