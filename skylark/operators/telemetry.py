"""Game telemetry: games delimited by start / death markers, per-game counters,
once-per-second samples of the held ship position, behaviour features and
running scores.

A player's events are ordered by ``(client_seq, event_id)``. Sessionising needs
the previous event and a running count per player; both use the bucketed scan
in :mod:`skylark.operators.scan`, so a player holding a large share of all
events is still processed by many tasks. Everything after that is keyed by
``(player, game_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions.stats import utc_day
from skylark.operators.scan import running_total

# Event kinds that take part in a game (compared exactly; anything else is ignored).
KNOWN_KINDS = ["start", "move", "shot", "kill", "coin", "death"]
ORDER = ["client_seq", "event_id"]
# Width of the client_seq ranges scanned independently when sessionising.
SEQ_BUCKET = 1 << 32
MICROS = 1_000_000


def counted_events(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Events once per ``event_id``, known kinds only.

    Copies of an event are equal in every column. ``within`` names columns by which the events are grouped and
    sorted anyway, so that copies are found there and no event has to be moved for it.
    """
    return events.dropDuplicates([*within, "event_id"]).where(F.col("kind").isin(KNOWN_KINDS))


def assign_games(events: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``game_no`` (1, 2, ... per player) to counted events.

    A game begins at a start event, at the player's first event, or at the first
    event after a death; a death ends its game. A player's events are cut into
    ``client_seq`` ranges scanned in parallel: within a range every event except
    the first knows from its predecessor whether it begins a game; one summary
    row per range (first kind, last kind, starts after the first event) is then
    scanned per player to settle each range's first event and the number of games
    begun before the range, and joined back. Only range summaries are scanned per
    player, so a player with a large share of all events is still spread out.
    """
    ev = counted_events(events).withColumn("_bucket", F.floor(F.col("client_seq") / F.lit(seq_bucket)))
    order = [F.col(c) for c in ORDER]
    local = Window.partitionBy("player", "_bucket").orderBy(*order)
    prev_kind = F.lag("kind").over(local)
    ev = ev.withColumn("_first", F.row_number().over(local) == 1) \
           .withColumn("_begins_here", (F.col("kind") == "start") | (prev_kind == "death"))
    seq = F.struct(*order)
    summary = ev.groupBy("player", "_bucket").agg(
        F.min_by("kind", seq).alias("_first_kind"), F.max_by("kind", seq).alias("_last_kind"),
        F.count_if(~F.col("_first") & F.col("_begins_here")).alias("_inner"))
    per_player = Window.partitionBy("player").orderBy("_bucket")
    before = per_player.rowsBetween(Window.unboundedPreceding, -1)
    carry_kind = F.lag("_last_kind").over(per_player)
    first_begins = (F.col("_first_kind") == "start") | carry_kind.isNull() | (carry_kind == "death")
    summary = summary.withColumn("_first_begins", first_begins) \
        .withColumn("_total", F.col("_inner") + F.col("_first_begins").cast("long"))
    summary = summary.select("player", "_bucket", "_first_begins",
                             F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carry"))
    joined = ev.join(summary, ["player", "_bucket"])
    begins = F.when(F.col("_first"), F.col("_first_begins")).otherwise(F.col("_begins_here")).cast("long")
    running = F.sum(begins).over(local.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn("game_no", (F.col("_carry") + running).cast("bigint")) \
        .drop("_bucket", "_first", "_begins_here", "_first_begins", "_carry")


def games(game_events: DataFrame) -> DataFrame:
    """``player, game_no, start_ts, end_ts, n_events, finished`` from events with ``game_no``."""
    first = F.struct(*[F.col(c) for c in ORDER])
    return game_events.groupBy("player", "game_no").agg(
        F.min_by("ts", first).alias("start_ts"),
        F.max(F.when(F.col("kind") == "death", F.col("ts"))).alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.max(F.col("kind") == "death").alias("finished"))


def event_points() -> F.Column:
    """Points that an event adds to the score of its game."""
    return F.when(F.col("kind").isin("kill", "coin"), F.coalesce(F.col("points"), F.lit(0))).otherwise(F.lit(0))


def counters(game_events: DataFrame) -> DataFrame:
    """Per game: coins, kills, shots, points, start and end, whether finished."""
    first = F.struct(*[F.col(c) for c in ORDER])
    return game_events.groupBy("player", "game_no").agg(
        F.count_if(F.col("kind") == "coin").alias("coins"),
        F.count_if(F.col("kind") == "kill").alias("kills"),
        F.count_if(F.col("kind") == "shot").alias("shots"),
        F.sum(event_points()).alias("points"),
        F.min_by("ts", first).alias("start_ts"),
        F.max(F.when(F.col("kind") == "death", F.col("ts"))).alias("end_ts"),
        F.max(F.col("kind") == "death").alias("finished"))


def finished_counters(game_events: DataFrame) -> DataFrame:
    return counters(game_events).where(F.col("finished"))


def ticks(game_events: DataFrame, finished: DataFrame | None = None) -> DataFrame:
    """Once-per-second samples of each finished game.

    Tick ``k`` is at ``start + k s`` for every such instant up to the death. It
    holds the position of the game's latest move or shot, by ``client_seq``, among
    those up to that instant: (0, 0) before any, NULL if that event has none. It
    counts the shots since the previous tick; the first tick starts at the start
    instant and leaves out shots with an earlier stamp.
    """
    fin = finished if finished is not None else finished_counters(game_events)
    span = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    n_ticks = F.floor(span / F.lit(MICROS))
    grid = (fin.select("player", "game_no", "start_ts", n_ticks.alias("_n"))
            .where(F.col("_n") >= 1)
            .select("player", "game_no", "start_ts",
                    F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n"))).alias("tick"))
            .withColumn("tick_ts", F.timestamp_micros(F.unix_micros("start_ts") + F.col("tick") * MICROS)))
    # One ordered pass per game over samples and move/shot events: the latest position so far and
    # the running shot count. Events at a sample's instant sort before it, but after sample 0, which
    # only holds the shots before the start.
    samples = grid.select("player", "game_no", "tick", "tick_ts", F.col("tick_ts").alias("_t"),
                          F.when(F.col("tick") == 0, -1).otherwise(1).alias("_is_tick"),
                          F.lit(None).cast("struct<client_seq:bigint,event_id:bigint,x:double,y:double>").alias("_pos"),
                          F.lit(0).alias("_shot"))
    points = game_events.where(F.col("kind").isin("move", "shot")).select(
        "player", "game_no", F.lit(None).cast("bigint").alias("tick"), F.lit(None).cast("timestamp").alias("tick_ts"),
        F.col("ts").alias("_t"), F.lit(0).alias("_is_tick"),
        F.struct("client_seq", "event_id", "x", "y").alias("_pos"),
        (F.col("kind") == "shot").cast("int").alias("_shot"))
    w = (Window.partitionBy("player", "game_no")
         .orderBy("_t", "_is_tick")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = (samples.unionByName(points)
               .withColumn("_held", F.max("_pos").over(w))
               .withColumn("_cum", F.sum("_shot").over(w))
               .where(F.col("_is_tick") != 0))
    previous = F.lag("_cum").over(Window.partitionBy("player", "game_no").orderBy("tick"))
    held = {c: F.when(F.col("_held").isNull(), F.lit(0.0)).otherwise(F.col(f"_held.{c}")) for c in ("x", "y")}
    return carried.withColumn("shots", (F.col("_cum") - previous).cast("bigint")).where(F.col("tick") > 0) \
        .select("player", "game_no", "tick", "tick_ts", held["x"].alias("x"), held["y"].alias("y"), "shots")


def round_half_up(col: F.Column, scale: int = 2) -> F.Column:
    """Round half away from zero on the shortest decimal form of a double (Spark's ``round``)."""
    return F.round(col, scale)


def session_features(game_events: DataFrame) -> DataFrame:
    """The seven behaviour features per finished game (NULL averages without ticks)."""
    fin = finished_counters(game_events)
    tk = ticks(game_events, fin)
    # Decimal sums don't depend on the order of rows, so a mean on the edge rounds the same way every time.
    mean = lambda c: round_half_up(F.avg(F.col(c).cast("decimal(28,10)"))).cast("double").alias(f"avg_{c}")
    means = tk.groupBy("player", "game_no").agg(mean("x"), mean("y"), mean("shots"))
    return (fin.join(means, ["player", "game_no"], "left")
            .select("player", "game_no", "avg_x", "avg_y", "coins", "kills", "shots", "avg_shots",
                    (F.col("shots") - F.col("kills")).alias("misses")))


def running_score(game_events: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Cumulative kill and coin points after each event of every game."""
    ev = game_events.withColumn("_bucket", F.floor(F.col("client_seq") / F.lit(seq_bucket)))
    scored = running_total(ev, ["player", "game_no"], ORDER, "_bucket", event_points(), "score")
    return scored.select("player", "game_no", "client_seq", "kind", "ts", "event_id",
                         F.col("score").cast("bigint").alias("score"))


def score_updates(running: DataFrame) -> DataFrame:
    """The running score at each kill (coin points show up at the next kill)."""
    return running.where(F.col("kind") == "kill").select("player", "game_no", "client_seq", "ts", "score")


def running_best(finished: DataFrame, games_per_bucket: int = 4096) -> DataFrame:
    """Each finished game's score and the player's best final score so far."""
    games_ = finished.select("player", "game_no", "end_ts", F.col("points").alias("score")) \
        .withColumn("_bucket", F.floor(F.col("game_no") / F.lit(games_per_bucket)))
    best = running_total(games_, ["player"], ["game_no"], "_bucket", F.col("score"), "best", how="max")
    return best.select("player", "game_no", "end_ts", "score", "best")


def final_scores(finished: DataFrame) -> DataFrame:
    """Positive final scores keyed by ``(time_stamp, name)``: whole epoch seconds of the
    death and its UTC date; when several games share a key the highest score stays."""
    scores = finished.where(F.col("points") > 0).select(
        F.unix_seconds("end_ts").alias("time_stamp"), F.col("player").alias("name"),
        F.col("points").alias("score"), utc_day("end_ts").alias("date"))
    return scores.groupBy("time_stamp", "name").agg(F.max("score").alias("score"), F.first("date").alias("date")) \
        .select("time_stamp", "name", "score", "date")
