"""Replay a topic from its message log: a fixed number of messages per micro-batch, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.sources.sinks import overwrite_partitions

# Trigger of a replay: the next micro-batch starts as soon as the last one is done.
AT_ONCE = "0 seconds"


def start_delivery(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the messages of a log stream to ``path`` with ``batch``, the micro-batch that brought them, from 1."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        delivered = batch.select("offset", "arrival_ts", "value", F.lit(batch_id + 1).cast("long").alias("batch"))
        overwrite_partitions(delivered, path, ["batch"])

    return messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(processingTime=AT_ONCE).start()


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("offset bigint, arrival_ts timestamp, value string, batch bigint").parquet(path)


def chunk_summary(log: DataFrame, rows: int) -> DataFrame:
    """What each micro-batch of ``rows`` messages holds."""
    return log.groupBy(F.floor(F.col("position") / rows).cast("long").alias("chunk")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
