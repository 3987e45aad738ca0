"""A topic kept in order: messages numbered without gaps, read as a stream by their positions.

:func:`append` sorts new messages by offset and numbers them on from the end of the log. The stream source
``message_log`` hands out a bounded run of positions per micro-batch, so its checkpoint says exactly which
messages were read: a restarted query goes on with the next one, whatever files they lie in.

Layout: one folder ``run=<first>-<end>`` per append, holding one folder per segment of positions. An append
counts once Spark has marked its folder complete; one that failed is written again by the next try.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from skylark.operators.scan import dense_numbering
from skylark.session import cut_lineage

SCHEMA = "position bigint, offset bigint, arrival_ts timestamp, value string"
ARROW_SCHEMA = pa.schema([("position", pa.int64()), ("offset", pa.int64()), ("arrival_ts", pa.timestamp("us", "UTC")), ("value", pa.string())])
# Messages per segment; a task reads one segment or part of it.
SEGMENT = 1 << 18
# Small row groups let a short run of positions skip most of its segment.
ROW_GROUP_BYTES = 4 << 20
OFFSETS_PER_BUCKET = 1 << 20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; Hadoop's name for S3 differs from Arrow's."""
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(urlparse(path).path) if path.startswith("file:") else path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def appends(path: str) -> list[tuple[int, int]]:
    """First position and end of every complete append, in order."""
    files, root = _file_system(path)
    folders = [f.path.rstrip("/") for f in files.get_file_info(fs.FileSelector(root, allow_not_found=True)) if f.type == fs.FileType.Directory]
    done = [f for f in folders if files.get_file_info(f + "/_SUCCESS").type == fs.FileType.File]
    return sorted(tuple(int(n) for n in f.rsplit("run=", 1)[1].split("-")) for f in done)


def append(spark: SparkSession, messages: DataFrame, path: str, keep_null: bool = False) -> int:
    """Add the messages (``offset, arrival_ts, value``) that come after the last one of the log; returns the new end.

    Rows with equal offset are one message. Messages at or before the last offset are in the log already and
    are left out, so an append can be repeated. Without ``keep_null``, messages without a value are left out.
    """
    path = path.rstrip("/")
    runs = appends(path)
    first = runs[-1][1] if runs else 0
    fresh = messages.select("offset", "arrival_ts", "value")
    if runs:
        last = read(spark, path).where(F.col("position") == first - 1).first()["offset"]
        fresh = fresh.where(F.col("offset") > last)
    if not keep_null:
        fresh = fresh.where(F.col("value").isNotNull())
    bucket = F.floor(F.col("offset") / OFFSETS_PER_BUCKET)
    # The numbering reads the offsets twice. Filtered alike, both reads share one pass over the messages.
    numbers = cut_lineage(dense_numbering(fresh.where(bucket.isNotNull()), "offset", bucket, "position", start=first))
    end = first + numbers.count()
    if end > first:
        numbered = fresh.dropDuplicates(["offset"]).join(numbers, "offset").withColumn("segment", F.floor(F.col("position") / SEGMENT))
        numbered.repartition("segment").sortWithinPartitions("segment", "position").write.mode("overwrite") \
            .option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("segment").parquet(f"{path}/run={first}-{end}")
    return end


def read(spark: SparkSession, path: str) -> DataFrame:
    """The whole log as a table."""
    runs = [f"{first}-{end}" for first, end in appends(path)]
    if not runs:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA + ", run string, segment bigint").parquet(path).where(F.col("run").isin(runs)).drop("run", "segment")


@dataclass
class Run(InputPartition):
    """The positions from ``first`` to before ``end`` in the segment stored in ``folder``."""
    folder: str
    first: int
    end: int


class LogReader(DataSourceStreamReader):
    """Reads a log in micro-batches of at most ``per_batch`` messages.

    Spark passes the last known position to :meth:`partitions` before it asks for newer ones, also after a
    restart; the reader keeps it, since a run of messages ends a fixed number after it.
    """

    def __init__(self, path: str, per_batch: int):
        self.path, self.per_batch, self.at = path.rstrip("/"), per_batch, 0

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        runs = appends(self.path)
        return {"position": max(self.at, min(self.at + self.per_batch, runs[-1][1] if runs else 0))}

    def partitions(self, start: dict, end: dict) -> list[Run]:
        low, high = start["position"], end["position"]
        self.at = high
        return [Run(f"{self.path}/run={first}-{stop}/segment={segment}", max(low, first, segment * SEGMENT), min(high, stop, (segment + 1) * SEGMENT))
                for first, stop in (appends(self.path) if high > low else []) if first < high and stop > low
                for segment in range(max(low, first) // SEGMENT, (min(high, stop) - 1) // SEGMENT + 1)]

    def read(self, partition: Run) -> Iterator[pa.RecordBatch]:
        files, folder = _file_system(partition.folder)
        position = ds.field("position")
        rows = ds.dataset(folder, filesystem=files, format="parquet").to_batches(
            columns=ARROW_SCHEMA.names, filter=(position >= partition.first) & (position < partition.end))
        for batch in rows:
            if batch.num_rows:
                columns = [batch.column(f.name) for f in ARROW_SCHEMA]
                # Spark may have written the time without a zone; it means UTC either way.
                yield pa.RecordBatch.from_arrays([c.cast(pa.timestamp("us")).cast(f.type) if pa.types.is_timestamp(f.type) else c.cast(f.type)
                                                  for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


class MessageLog(DataSource):
    """Stream source with the options ``path`` and ``perBatch``, the most messages of one micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LogReader:
        return LogReader(self.options["path"], int(self.options.get("perBatch", 1000)))


def stream(spark: SparkSession, path: str, per_batch: int = 1000) -> DataFrame:
    """The log as a stream of ``position, offset, arrival_ts, value``, in order, up to ``per_batch`` messages at a time.

    Executors read the log with Arrow, so its folder must be one that Arrow can open: a shared file system,
    HDFS, S3 or Google Cloud Storage.
    """
    spark.dataSource.register(MessageLog)
    return spark.readStream.format(MessageLog.name()).option("path", path).option("perBatch", per_batch).load()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has read everything that is in its log now, and stop it.

    The query must run with a processing-time trigger: Spark would read a source written in Python in one
    single batch under ``availableNow``.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
