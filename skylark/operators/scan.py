"""Ordered scans that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task. The helpers here split each key's ordered rows into *buckets* -- ranges of a
column that is monotone in the scan order (a time or sequence range) -- scan
each ``(key, bucket)`` independently, summarise every bucket in one row, scan the
(small) bucket summaries per key, and join the carried value back. The result
is exact; the per-key work that is serial is proportional to the number of
buckets, not the number of rows.

``bucket`` must be non-decreasing along ``order`` within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on ``on`` where a NULL key matches a NULL key (NULL is a key value here)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in on])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: str,
                  value: Column | str, out: str, how: str = "sum") -> DataFrame:
    """Add ``out`` = inclusive running ``sum`` (or ``max``) of ``value`` within each key.

    NULL values are ignored, as in SQL aggregates; a ``sum`` with nothing yet is 0.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    val = F.col(value) if isinstance(value, str) else value
    keys = list(keys)
    tmp = df.withColumn("_scan_v", val)
    local_w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(_UNBOUNDED, 0)
    tmp = tmp.withColumn("_scan_local", agg("_scan_v").over(local_w))
    summary = tmp.groupBy(*keys, bucket).agg(agg("_scan_v").alias("_scan_bucket"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    summary = summary.select(*keys, bucket, agg("_scan_bucket").over(carry_w).alias("_scan_carry"))
    joined = _join_null_safe(tmp, summary, [*keys, bucket])
    if how == "sum":
        result = F.coalesce(F.col("_scan_carry"), F.lit(0)) + F.coalesce(F.col("_scan_local"), F.lit(0))
    else:
        result = F.greatest(F.col("_scan_carry"), F.col("_scan_local"))
    return joined.withColumn(out, result).drop("_scan_v", "_scan_local", "_scan_carry")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: str,
                  columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` = value of ``c`` on the previous row of the same key (NULL on the first)
    and ``<prefix>exists`` telling whether there is a previous row."""
    keys = list(keys)
    order_cols = _cols(order)
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    tmp = df.withColumn("_scan_prev", F.lag(packed).over(local_w)) \
            .withColumn("_scan_first", F.row_number().over(local_w) == 1)
    order_key = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    summary = df.groupBy(*keys, bucket).agg(F.max_by(packed, order_key).alias("_scan_last"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.select(*keys, bucket, F.lag("_scan_last").over(carry_w).alias("_scan_carry"))
    joined = _join_null_safe(tmp, summary, [*keys, bucket])
    prev = F.when(F.col("_scan_first"), F.col("_scan_carry")).otherwise(F.col("_scan_prev"))
    joined = joined.withColumn("_scan_p", prev)
    for c in columns:
        joined = joined.withColumn(f"{prefix}{c}", F.col("_scan_p").getField(c))
    return joined.withColumn(f"{prefix}exists", F.col("_scan_p").isNotNull()) \
                 .drop("_scan_prev", "_scan_first", "_scan_carry", "_scan_p")


def dense_numbering(keys_df: DataFrame, key: str, bucket: Column, out: str, start: int = 1) -> DataFrame:
    """Number the distinct values of ``key`` densely in ascending order.

    ``bucket`` must be monotone in ``key`` (for example the hour of a timestamp);
    each bucket is numbered locally and offset by the sizes of earlier buckets,
    so only the bucket sizes pass through a single ordered scan.
    """
    distinct = keys_df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_num_bucket", bucket)
    local_w = Window.partitionBy("_num_bucket").orderBy(key)
    local = distinct.withColumn("_num_local", F.row_number().over(local_w))
    sizes = distinct.groupBy("_num_bucket").agg(F.count(F.lit(1)).alias("_num_size"))
    carry_w = Window.orderBy("_num_bucket").rowsBetween(_UNBOUNDED, -1)
    sizes = sizes.select("_num_bucket", F.coalesce(F.sum("_num_size").over(carry_w), F.lit(0)).alias("_num_carry"))
    return local.join(sizes, "_num_bucket") \
        .select(key, (F.col("_num_carry") + F.col("_num_local") + F.lit(start - 1)).cast("bigint").alias(out))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, out: str = "rank",
          salt: Column | None = None, n_salts: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each key by ``order`` and number them 1..k in ``out``.

    Rows are first cut to ``k`` per ``(key, salt)`` so a hot key is spread over
    ``n_salts`` tasks; the final ranking per key sees at most ``n_salts * k`` rows.
    ``order`` must be a total order for the result to be deterministic.
    """
    keys = list(keys)
    if salt is None:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n_salts))
    staged = df.withColumn("_topk_salt", salt)
    w1 = Window.partitionBy(*keys, "_topk_salt").orderBy(*order)
    staged = staged.withColumn("_topk_r", F.row_number().over(w1)).where(F.col("_topk_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return staged.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= k) \
        .drop("_topk_salt", "_topk_r")
