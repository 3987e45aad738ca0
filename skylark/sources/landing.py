"""Idempotent landing of raw feeds into keyed tables.

A landed table is Parquet partitioned by a coarse range of its key
(``key_bucket``). Merging an increment appends only the keys that are not in
the table yet; only the buckets that the increment touches are read for that. Copies of one key are identical, so "insert if absent" is an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "key_bucket"


def _with_bucket(df: DataFrame, key: str, width: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(key) / F.lit(width)).cast("long"))


def landed_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merge_increment(spark: SparkSession, increment: DataFrame, path: str, key: str, schema: T.StructType,
                    width: int = 1 << 20) -> int:
    """Append the rows of ``increment`` whose ``key`` is not landed yet; returns how many."""
    fresh = _with_bucket(increment.dropDuplicates([key]), key, width)
    if landed_exists(spark, path):
        landed = spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.LongType())])).parquet(path)
        # One value per ``width`` keys of the increment.
        touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
        fresh = fresh.join(landed.where(F.col(BUCKET).isin(touched)).select(BUCKET, key), [BUCKET, key], "left_anti")
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n:
        fresh.write.mode("append").partitionBy(BUCKET).parquet(path)
    return n


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BUCKET, T.LongType())])
    return spark.read.schema(full).parquet(path).drop(BUCKET)
