"""Ship position and shots once a second, given out while the games are still running.

Events are kept by the hour of their own time, and one row per player and hour tells how its games join on to
the hours before. A game belongs to the hour in which it begins. New events, late ones too, lead to the games
they change: those that begin in their hour, and those that gain or lose the first events of an hour. Only these
are sampled again, and only samples that are new, changed or gone are written. Games are numbered on reading, so
a late start does not rewrite every game after it. Samples are stored by the day in which their game begins, so
that a micro-batch reads those of a few days, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.operators import telemetry
from skylark.session import cut_lineage
from skylark.sources.event_hours import DAY_HOURS, HOUR, read_hours, store_events
from skylark.sources.state_log import StateLog

MOST_LATE = "INTERVAL 3 HOURS"
HOURS = "player string, hour bigint, first_kind string, last_kind string, inner_games bigint"
SAMPLE = [*HOUR, "place", "tick", "day"]
VALUES = ["tick_ts", "x", "y", "shots"]
SAMPLES = "player string, hour bigint, place bigint, tick bigint, tick_ts timestamp, x double, y double, shots bigint, day bigint"
# A game's key while it is sampled: its hour times this, plus its place among the games of the hour.
PLACES = 1 << 32


def _hours(path: str) -> StateLog:
    return StateLog(f"{path}/hours", HOUR, HOURS)


def _samples(path: str) -> StateLog:
    return StateLog(f"{path}/samples", SAMPLE, SAMPLES, "day")


def number_in_hour(events: DataFrame) -> DataFrame:
    """Add ``inner``: how many games have begun in the hour so far, its first event aside."""
    events = telemetry.counted_events(events, within=[*HOUR, "client_seq"])
    in_hour = Window.partitionBy(*HOUR).orderBy(*telemetry.ORDER)
    before = F.lag("kind").over(in_hour)
    begins = before.isNotNull() & ((F.col("kind") == "start") | (before == "death"))
    return events.withColumn("_begins", begins.cast("bigint")) \
        .withColumn("inner", F.sum("_begins").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).drop("_begins")


def join_hours(hours: DataFrame) -> DataFrame:
    """How each player's hours join on.

    Adds ``opens`` (1 if the hour's first event begins a game), ``games`` begun in the hour, ``earlier`` games
    before it, and ``goes_on``: hour and place of the earlier game that its first event belongs to, if it begins none.
    """
    in_turn = Window.partitionBy("player").orderBy("hour")
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.lag("last_kind").over(in_turn), F.lit("death")) == "death"
    return hours.withColumn("opens", ((F.col("first_kind") == "start") | ended).cast("bigint")) \
        .withColumn("games", F.col("inner_games") + F.col("opens")) \
        .withColumn("earlier", F.coalesce(F.sum("games").over(before), F.lit(0))) \
        .withColumn("goes_on", F.last(F.when(F.col("games") > 0, F.struct("hour", F.col("games").alias("place"))), ignorenulls=True).over(before)) \
        .withColumn("goes_on", F.when(F.col("opens") == 0, F.col("goes_on")))


def changed_games(now: DataFrame, earlier: DataFrame) -> DataFrame:
    """Player and hour of the beginning of all games that new events change.

    Both tables come from :func:`join_hours`; ``_new`` marks the hours with new events in ``now``.
    """
    old = earlier.select(*HOUR, F.col("opens").alias("_opened"), F.col("goes_on").alias("_went_on"))
    changed = F.col("_new") | (F.col("opens") != F.col("_opened")) | ~F.col("goes_on").eqNullSafe(F.col("_went_on"))
    begins = F.explode(F.array("hour", "goes_on.hour", "_went_on.hour")).alias("hour")
    return now.join(old, HOUR, "left").where(changed).select("player", begins).where("hour IS NOT NULL").distinct()


def spans(game_events: DataFrame) -> DataFrame:
    """Start and end of each game; one that is still running ends with its latest event so far."""
    death = F.max(F.when(F.col("kind") == "death", F.col("ts")))
    return game_events.groupBy("player", "game_no").agg(
        F.min_by("ts", F.struct(*telemetry.ORDER)).alias("start_ts"), F.coalesce(death, F.max("ts")).alias("end_ts"))


def _games_of(spark: SparkSession, path: str, hours: DataFrame, begun: DataFrame, batch_id: int) -> DataFrame:
    """All events of the games that begin in the hours ``begun``, with their key as ``game_no``."""
    since = begun.withColumnRenamed("hour", "_since")
    needed = hours.join(begun, HOUR, "left_semi").union(
        hours.join(since, (hours["player"] == since["player"]) & (F.col("goes_on.hour") == F.col("_since")), "left_semi")).distinct()
    needed = cut_lineage(needed.select(*HOUR, "opens", "goes_on"))
    events = number_in_hour(read_hours(spark, path, needed, batch_id)).join(needed, HOUR).withColumn("_place", F.col("inner") + F.col("opens"))
    own = F.col("_place") > 0
    placed = events.withColumn("hour", F.when(own, F.col("hour")).otherwise(F.col("goes_on.hour"))) \
        .withColumn("_place", F.when(own, F.col("_place")).otherwise(F.col("goes_on.place")))
    return placed.join(begun, HOUR, "left_semi").withColumn("game_no", F.col("hour") * PLACES + F.col("_place")) \
        .drop("hour", "inner", "opens", "goes_on", "_place")


def sample_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Take in one micro-batch of events and write the samples that it adds, changes or takes away."""
    in_time = F.col("ingest_ts") <= F.col("ts") + F.expr(MOST_LATE)
    touched = store_events(batch.where(in_time & F.col("kind").isin(telemetry.KNOWN_KINDS)), batch_id, path)
    if touched.isEmpty():
        return
    order = F.struct(*telemetry.ORDER)
    fresh = cut_lineage(number_in_hour(read_hours(spark, path, touched, batch_id)).groupBy(*HOUR).agg(
        F.min_by("kind", order).alias("first_kind"), F.max_by("kind", order).alias("last_kind"), F.max("inner").alias("inner_games")))
    known = cut_lineage(_hours(path).before(spark, batch_id).join(touched.select("player").distinct(), "player", "left_semi"))
    others = known.join(touched, HOUR, "left_anti")
    hours = cut_lineage(join_hours(fresh.withColumn("_new", F.lit(True)).unionByName(others.withColumn("_new", F.lit(False)))))
    begun = cut_lineage(changed_games(hours, join_hours(known)))

    games = cut_lineage(_games_of(spark, path, hours, begun, batch_id))
    now = telemetry.ticks(games, spans(games)).withColumn("hour", F.floor(F.col("game_no") / PLACES)) \
        .withColumn("place", F.pmod("game_no", F.lit(PLACES))).withColumn("day", F.floor(F.col("hour") / DAY_HOURS)) \
        .select(*SAMPLE, F.struct(*VALUES).alias("_now"))
    wanted = [r[0] for r in begun.select("hour").distinct().collect()]
    in_days = F.col("day").isin(sorted({h // DAY_HOURS for h in wanted}))
    given = _samples(path).before(spark, batch_id).where(in_days & F.col("hour").isin(wanted)).join(begun, HOUR, "left_semi") \
        .where("tick_ts IS NOT NULL").select(*SAMPLE, F.struct(*VALUES).alias("_given"))
    # Earlier samples are grouped by the same columns, so they are not shuffled again for the comparison.
    changed = now.join(given, SAMPLE, "full").where(~F.col("_now").eqNullSafe(F.col("_given"))).select(*SAMPLE, "_now.*")
    _samples(path).write(cut_lineage(changed), batch_id)
    _hours(path).write(fresh, batch_id)


def changes(spark: SparkSession, path: str) -> DataFrame:
    """Every sample as it was given out, with its ``batch_id``; one without ``tick_ts`` takes an earlier one back."""
    return spark.read.schema(SAMPLES + ", batch_id bigint").parquet(f"{path}/samples/log").drop("day")


def current_samples(spark: SparkSession, path: str) -> DataFrame:
    """``player, game_no, tick, tick_ts, x, y, shots`` as they stand now, running games included."""
    earlier = join_hours(_hours(path).now(spark)).select(*HOUR, "earlier")
    return _samples(path).now(spark).where("tick_ts IS NOT NULL").join(earlier, HOUR) \
        .select("player", (F.col("earlier") + F.col("place")).alias("game_no"), "tick", *VALUES)


def start(events: DataFrame, path: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Sample the games of a live event stream; ``path`` keeps events, hours and samples."""
    return events.writeStream.foreachBatch(lambda batch, number: sample_batch(batch.sparkSession, batch, number, path)) \
        .option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
