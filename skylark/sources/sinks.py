"""Sinks: written tables, appendable CSV folders and idempotent per-batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet. The default refuses to replace an existing folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back (cuts lineage)."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Text comes back as it went in: outer spaces, quotes and backslashes are kept, in writing and reading.
EXACT_CSV = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def append_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Append ``df`` as CSV files to a folder (headerless by default)."""
    df.write.mode("append").options(header=header, **EXACT_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    return spark.read.schema(schema).options(header=header, **EXACT_CSV).csv(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Rerunning with the same rows rewrites the same partitions, so nothing is duplicated.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def latest_per_key(log: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """From an append-only log of row versions, keep the newest version of every key."""
    others = [c for c in log.columns if c not in keys and c != version]
    newest = F.max_by(F.struct(*others), F.col(version)).alias("_latest")
    return log.groupBy(*keys).agg(newest).select(*keys, "_latest.*")


def compact_versions(log: DataFrame, keys: list[str], snapshot_root: str, version: str = "batch_id") -> int:
    """Write the newest version of every key up to the log's latest batch as a snapshot.

    The snapshot goes to ``<snapshot_root>/upto=<batch>``; the log itself is left as it is, and
    :func:`read_compacted` combines the newest snapshot with only the later log partitions.
    Returns the batch the snapshot covers (-1 for an empty log).
    """
    upto = log.agg(F.max(version)).first()[0]
    if upto is None:
        return -1
    snapshot = latest_per_key(log.where(F.col(version) <= upto), keys).withColumn(version, F.lit(upto).cast("long"))
    snapshot.write.parquet(f"{snapshot_root.rstrip('/')}/upto={int(upto)}")
    return int(upto)


def read_compacted(spark: SparkSession, log_path: str, keys: list[str], snapshot_root: str,
                   version: str = "batch_id") -> DataFrame:
    """Newest version per key from the latest snapshot plus the log partitions written after it."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshot_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    covered = [int(s.getPath().getName().split("=", 1)[1]) for s in (fs.listStatus(root) if fs.exists(root) else [])
               if s.getPath().getName().startswith("upto=")]
    log = spark.read.parquet(log_path)
    if not covered:
        return latest_per_key(log, keys, version)
    upto = max(covered)
    snapshot = spark.read.parquet(f"{snapshot_root.rstrip('/')}/upto={upto}")
    newer = log.where(F.col(version) > upto)  # partition pruning on the batch column
    return latest_per_key(snapshot.unionByName(newer.select(*snapshot.columns)), keys, version)
