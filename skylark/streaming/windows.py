"""Per-device window features and activity predictions on the sensor stream.

Readings are parsed once; bad messages go to their own file sink. Good
readings are filtered by the lateness rule (arrival at most ``max_delay``
after the end of their window), de-duplicated across micro-batches by
``(device_id, value)`` and aggregated per device and 5-second window. The
watermark is a little longer than the lateness rule, so it only bounds state
and never drops a reading the rule keeps. It follows the earlier of window and
arrival time, so a device whose clock runs ahead cannot make the readings of
others late. Repeats and windows are kept by window time all the same: what such
a device sends stays in the state until the watermark reaches its window.

The aggregate runs in update mode; each micro-batch appends the changed
windows to a version log partitioned by batch id (a replayed batch rewrites
its own partition), and readers take the newest version of every window.
Predictions are made in the same ``foreachBatch`` with a model loaded once
when the query starts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.functions.stats import floor_seconds
from skylark.operators import sensors as ops
from skylark.sources.sinks import latest_per_key, overwrite_partitions, read_compacted

KEYS = ["device_id", "window_start"]
# Spark marks the column that state is kept by with the delay of its watermark.
STATE_TIME = "spark.watermarkDelayMs"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")


def start_quarantine(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write every unparseable message (raw, with its reason) to a Parquet file sink."""
    bad = ops.parsed_messages(feed).where(F.col("reason").isNotNull()) \
        .select("offset", "device_id", "value", "arrival_ts", "reason")
    writer = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def window_stream(feed: DataFrame, size_seconds: int = 5, max_delay_seconds: int = 3600,
                  watermark_margin_seconds: int = 300) -> DataFrame:
    """Streaming per-device window features (update mode) of the on-time good readings."""
    parsed = ops.parsed_messages(feed).where(F.col("reason").isNull())
    start = floor_seconds("ts", size_seconds)
    timely = ops.on_time(parsed, size_seconds, max_delay_seconds).withColumn("_seen", F.least(start, "arrival_ts"))
    delay = max_delay_seconds + size_seconds + watermark_margin_seconds
    # The watermark comes from one column, and the state goes by another.
    by_window = timely.withWatermark("_seen", f"{delay} seconds") \
        .select("device_id", "value", "ts", *ops.AXES, start.alias("window_start", metadata={STATE_TIME: delay * 1000}))
    return by_window.dropDuplicatesWithinWatermark(["device_id", "value"]).groupBy(*KEYS).agg(*ops.window_statistics())


def start_windows(feed: DataFrame, log_path: str, checkpoint: str, model: PipelineModel | None = None,
                  predictions_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Run the window aggregate; append window versions (and predictions) per micro-batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Written twice (versions, predictions): keep the micro-batch for its own duration only.
        changed = batch.persist() if model is not None else batch
        try:
            versions = changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
            overwrite_partitions(versions, log_path, ["batch_id"])
            if model is not None and predictions_path:
                predicted = predict_windows(model, changed).withColumn("batch_id", F.lit(batch_id).cast("long"))
                overwrite_partitions(predicted, predictions_path, ["batch_id"])
        finally:
            if model is not None:
                changed.unpersist()

    writer = window_stream(feed).writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_windows(spark: SparkSession, log_path: str, snapshot_root: str | None = None) -> DataFrame:
    """Newest version of every window (from a compacted snapshot plus later batches when given)."""
    if snapshot_root:
        return read_compacted(spark, log_path, KEYS, snapshot_root)
    return latest_per_key(spark.read.parquet(log_path), KEYS)


def predict_windows(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """``device_id, window_start, last_ts, activity, line`` with ``line`` in device local time."""
    scored = model.transform(windows)
    local = F.date_format(F.col("last_ts") + F.expr("INTERVAL 7 HOURS"), "yyyy-MM-dd HH:mm:ss")
    return scored.select("device_id", "window_start", "last_ts", F.col("predicted_activity").alias("activity"),
                         F.concat(local, F.lit(", "), F.col("predicted_activity")).alias("line"))


def read_predictions(spark: SparkSession, path: str, snapshot_root: str | None = None) -> DataFrame:
    if snapshot_root:
        return read_compacted(spark, path, KEYS, snapshot_root).drop("batch_id")
    return latest_per_key(spark.read.parquet(path), KEYS)
