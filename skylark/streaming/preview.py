"""Inspection sink: the first rows of every micro-batch of a running query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.sources.sinks import overwrite_partitions


def start_console(stream: DataFrame, n: int = 10) -> StreamingQuery:
    """Print the first ``n`` rows of each micro-batch on the driver's console."""
    return stream.writeStream.format("console").option("numRows", n).option("truncate", False).start()


def start_preview(stream: DataFrame, path: str, checkpoint: str, order: list[Column], n: int = 10,
                  every: str | None = None, chunk: str | None = None) -> StreamingQuery:
    """Keep the first ``n`` rows (by ``order``) of each micro-batch, with its number as ``batch_id``.

    Runs over what is there now, or on and on ``every`` so often. A backlog that is worked off many batches at a
    time names in the column ``chunk`` the batch that each row belongs to; a chunk must come in one piece.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id) if chunk is None else F.col(chunk)
        numbered = batch.withColumn("batch_id", number.cast("int")).drop(*[chunk] if chunk else [])
        # Spark cuts each task's rows to ``n`` per batch before it brings them together.
        ranked = numbered.withColumn("row", F.row_number().over(Window.partitionBy("batch_id").orderBy(*order))).where(F.col("row") <= n)
        overwrite_partitions(ranked.withColumn("written_by", F.lit(batch_id)), path, ["written_by"])

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def read_preview(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path).drop("written_by")
    return rows.select(*[c for c in rows.columns if c != "batch_id"], "batch_id")
