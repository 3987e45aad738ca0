"""Score messages from the live event stream, complete however late an event comes.

Events are kept by the hour of their own time. Each player's hour has a summary: whether a game begins in it,
the points of its last game, and how it ends. Summaries join from left to right, so the score that a game
brings into an hour follows from the summaries before it. An event therefore costs a scan of its own hour; later
hours are read again only if the score they start with has changed. Messages that are new or have another
value are published. No clock decides whether an event counts, and a replayed batch replaces its own
partitions, so no message is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.operators import telemetry
from skylark.session import cut_lineage
from skylark.sources.event_hours import DAY_HOURS, HOUR, read_hours, store_events
from skylark.sources.sinks import latest_per_key, overwrite_partitions
from skylark.sources.state_log import StateLog

KEYS = ["player", "client_seq"]
MESSAGES = "player string, client_seq bigint, topic string, value string, day bigint, batch_id bigint"
SUMMARY = "player string, hour bigint, begins boolean, points bigint, last_kind string, carry bigint"


def scan_hours(events: DataFrame) -> DataFrame:
    """Counted events with ``score``, the points since the last begin of a game in the hour, and ``begun``, whether there was one."""
    order = [F.col(c) for c in telemetry.ORDER]
    in_hour = Window.partitionBy(*HOUR).orderBy(*order)
    begins = (F.col("kind") == "start") | F.coalesce(F.lag("kind").over(in_hour) == "death", F.lit(False))
    games = telemetry.counted_events(events).withColumn("_begins", begins.cast("int")) \
        .withColumn("_game", F.sum("_begins").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    in_game = Window.partitionBy(*HOUR, "_game").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return games.select(*HOUR, *telemetry.ORDER, "kind", F.sum(telemetry.event_points()).over(in_game).alias("score"), (F.col("_game") > 0).alias("begun"))


def summarise(scanned: DataFrame) -> DataFrame:
    """One row per player and hour: does a game begin in it, the points of its last game, and its last kind of event."""
    order = F.struct(*telemetry.ORDER)
    return scanned.groupBy(*HOUR).agg(F.max("begun").alias("begins"), F.max_by("score", order).alias("points"), F.max_by("kind", order).alias("last_kind"))


def with_carry(summaries: DataFrame) -> DataFrame:
    """Add ``carry``: the points that the game under way brings into each hour of a player."""
    hours = Window.partitionBy("player").orderBy("hour")
    # A sum starts anew where a game begins within the hour, and after an hour that ends with a death.
    anew = F.col("begins") | F.coalesce(F.lag("last_kind").over(hours) == "death", F.lit(False))
    runs = summaries.withColumn("_run", F.sum(anew.cast("int")).over(hours.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = F.sum("points").over(Window.partitionBy("player", "_run").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    carry = F.when(F.lag("last_kind").over(hours) == "death", 0).otherwise(F.coalesce(F.lag("_so_far").over(hours), F.lit(0)))
    return runs.withColumn("_so_far", so_far).withColumn("carry", carry.cast("bigint")).drop("_run", "_so_far")


def publish_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, topic: str = "/scores") -> None:
    """Store the events of one micro-batch and publish the messages they add or change."""
    number = F.lit(batch_id).cast("long")
    touched = store_events(batch, batch_id, path)
    if touched.isEmpty():
        return
    state = StateLog(f"{path}/summaries", HOUR, SUMMARY)
    scanned = cut_lineage(scan_hours(read_hours(spark, path, touched, batch_id)))
    known = state.before(spark, batch_id).join(touched.select("player").distinct(), "player", "left_semi")
    others = known.join(touched, HOUR, "left_anti").withColumnRenamed("carry", "_old")
    summaries = cut_lineage(with_carry(summarise(scanned).withColumn("_old", F.lit(None).cast("bigint")).unionByName(others)))
    changed = cut_lineage(summaries.where(~F.col("carry").eqNullSafe(F.col("_old"))).drop("_old"))
    later = changed.join(touched, HOUR, "left_anti")
    if not later.isEmpty():
        scanned = scanned.unionByName(scan_hours(read_hours(spark, path, later, batch_id)))
    state.write(changed, batch_id)
    score = F.col("score") + F.when(F.col("begun"), 0).otherwise(F.col("carry"))
    messages = scanned.where("kind = 'kill'").join(changed.select(*HOUR, "carry"), HOUR).select(
        *KEYS, F.lit(topic).alias("topic"), F.concat_ws(": ", "player", score.cast("string")).alias("value"), F.floor(F.col("hour") / DAY_HOURS).alias("day"))
    if batch_id and _exists(spark, f"{path}/topic"):
        days = [r[0] for r in changed.select(F.floor(F.col("hour") / DAY_HOURS)).distinct().collect()]
        sent = latest_per_key(_topic(spark, path).where((F.col("batch_id") < batch_id) & F.col("day").isin(days)), KEYS)
        messages = messages.join(sent.select(*KEYS, "value"), [*KEYS, "value"], "left_anti")
    overwrite_partitions(cut_lineage(messages).withColumn("batch_id", number), f"{path}/topic", ["day", "batch_id"])


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(f"{path}/topic")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Every message published so far, with the micro-batch that sent it."""
    return _topic(spark, path).drop("day")


def current_messages(spark: SparkSession, path: str) -> DataFrame:
    """The message that holds for each kill; a late event may have replaced an earlier value."""
    return latest_per_key(read_topic(spark, path), KEYS)


def start(spark: SparkSession, events: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish each kill's running score as an unkeyed ``NAME: SCORE`` message."""
    writer = events.writeStream.foreachBatch(lambda df, number: publish_batch(spark, df, number, path)) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
