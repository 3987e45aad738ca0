"""Live activity of everything that arrives in the same five seconds, all devices mixed.

Every good message counts, producer retries included. A micro-batch writes the
statistics of its own messages per arrival window, puts the windows it touched
together with what earlier micro-batches saw of them, and logs what each model
makes of them. Partitions carry the batch id, so a replayed micro-batch rewrites
its own rows, and messages may come in any order without being dropped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.functions.stats import floor_seconds, utc_day
from skylark.operators import sensors as ops
from skylark.sources.sinks import latest_per_key, overwrite_partitions

WINDOW_SECONDS = 5
MEASURES = "window_start timestamp, n bigint, last_ts timestamp, x_sd double, y_sd double, z_sd double"


def add_predictions(models: dict[str, PipelineModel], windows: DataFrame) -> DataFrame:
    """``windows`` with the activity that each model predicts, in a column named like the model."""
    for name, model in models.items():
        windows = model.transform(windows).select(*windows.columns, F.col("predicted_activity").alias(name))
    return windows


def start(feed: DataFrame, models: dict[str, PipelineModel], out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score the arrival windows of ``feed`` with ``models``, which are loaded before the stream starts."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        seen = batch.groupBy(floor_seconds("arrival_ts", WINDOW_SECONDS).alias("window_start")).agg(*ops.window_statistics()) \
            .withColumns({"day": utc_day("window_start"), "batch_id": number})
        overwrite_partitions(seen, out + "/seen", ["day", "batch_id"])
        log = batch.sparkSession.read.schema(seen.schema).parquet(out + "/seen").where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("day", "window_start")
        # One value per day of arrivals; only those days are read.
        days = [r.day for r in touched.select("day").distinct().collect()]
        whole = ops.merge_windows(log.where(F.col("day").isin(days)).join(touched, ["day", "window_start"], "left_semi"), ["window_start"])
        scored = add_predictions(models, whole.select("window_start", "n", "last_ts", "x_sd", "y_sd", "z_sd"))
        overwrite_partitions(scored.withColumn("batch_id", number), out + "/windows", ["batch_id"])

    good = ops.parsed_messages(feed).where(F.col("reason").isNull())
    writer = good.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def read_windows(spark: SparkSession, out: str, models: list[str]) -> DataFrame:
    """Every arrival window as it was last scored."""
    schema = ", ".join([MEASURES, *[f"{m} string" for m in models], "batch_id bigint"])
    return latest_per_key(spark.read.schema(schema).parquet(out + "/windows"), ["window_start"])
