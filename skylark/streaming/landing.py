"""Landing a feed from a stream: every micro-batch is merged into a keyed table.

The merge appends only unseen keys, so a replayed micro-batch or a restart
from the checkpoint lands nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylark.sources.landing import merge_increment


def land_stream(spark: SparkSession, source: DataFrame, path: str, key: str, schema: T.StructType,
                checkpoint: str, prepare: Callable[[DataFrame], DataFrame] | None = None,
                width: int = 1 << 20, available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        merge_increment(spark, rows, path, key, schema, width)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
