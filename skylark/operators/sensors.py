"""Accelerometer messages and recordings: parsing, quarantine, data quality,
time-window features and fixed-size reading blocks.

Producer retries repeat a payload under a new offset, so a reading is one
distinct ``(device_id, value)``; de-duplicating by that pair is a hash
aggregate whose key includes the payload, so a device sending a large share
of the feed is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions.parse import with_reading
from skylark.operators.profiling import exact_quantiles
from skylark.functions.stats import sd_or_zero
from skylark.operators.scan import running_total

AXES = ["x", "y", "z"]
# Activity labels: code and name.
LABEL_CODES = {"run": 1, "walk": 2, "stand": 3}
# Activity names in recording file names.
RECORDING_ACTIVITIES = {"running": "run", "walking": "walk", "standing": "stand"}


def parsed_messages(feed: DataFrame) -> DataFrame:
    """Every message with ``ts, x, y, z`` and a ``reason`` that is NULL for a good one."""
    return with_reading(feed, "value").select(*feed.columns, "ts", "x", "y", "z", "reason")


def good_readings(feed: DataFrame) -> DataFrame:
    """One row per good distinct ``(device_id, value)``: the copy with the smallest offset."""
    first = (feed.groupBy("device_id", "value")
             .agg(F.min(F.struct("offset", "arrival_ts")).alias("_first"))
             .select("device_id", "value", "_first.offset", "_first.arrival_ts"))
    parsed = parsed_messages(first)
    return parsed.where(F.col("reason").isNull()).select("offset", "device_id", "ts", "x", "y", "z", "arrival_ts")


def quarantined(feed: DataFrame) -> DataFrame:
    """Every message that cannot be parsed (repeats included) with the reason."""
    return parsed_messages(feed).where(F.col("reason").isNotNull()) \
        .select("offset", "device_id", "value", "arrival_ts", "reason")


def feed_quality(feed: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per device (NULL is one device): messages, bad, retries, late good rows, first/last reading."""
    parsed = parsed_messages(feed)
    good = F.col("reason").isNull()
    late = good & (F.col("arrival_ts") > F.col("ts") + F.expr(f"INTERVAL {int(late_after_seconds)} SECONDS"))
    # Two-level aggregate: per payload first (retries of one payload meet there), then per device.
    by_payload = parsed.groupBy("device_id", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~good).alias("_bad"), F.count_if(late).alias("_late"),
        F.min(F.when(good, F.col("ts"))).alias("_ts"))
    return by_payload.groupBy("device_id").agg(
        F.sum("_n").alias("n_messages"), F.sum("_bad").alias("n_bad"),
        F.sum(F.col("_n") - 1).alias("n_retries"), F.sum("_late").alias("n_late"),
        F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"))


def window_features(readings: DataFrame, size: str = "5 seconds", keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Per key and epoch-aligned tumbling window of ``ts``: count, first / last reading,
    per-axis mean and sample SD (0 for one reading). Works on tables and streams."""
    grouped = readings.groupBy(*keys, F.window("ts", size).alias("_w")).agg(*window_statistics())
    return grouped.select(*keys, F.col("_w.start").alias("window_start"), "n", "first_ts", "last_ts",
                          *[f"{a}_mean" for a in AXES], *[f"{a}_sd" for a in AXES])


def window_statistics() -> list[Column]:
    """The aggregates of one window: count, first / last reading, per-axis mean and sample SD."""
    return [F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            *[F.avg(a).alias(f"{a}_mean") for a in AXES], *[sd_or_zero(a).alias(f"{a}_sd") for a in AXES]]


def merge_windows(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Put windows together whose readings were aggregated in several parts."""
    n, single = F.sum("n"), F.count(F.lit(1)) == 1
    mean = {a: F.sum(F.col("n") * F.col(f"{a}_mean")) / n for a in AXES}
    spread = {a: F.sum((F.col("n") - 1) * F.col(f"{a}_sd") ** 2 + F.col("n") * F.col(f"{a}_mean") ** 2) - n * mean[a] ** 2 for a in AXES}
    return parts.groupBy(*keys).agg(
        n.alias("n"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.when(single, F.max(f"{a}_mean")).otherwise(mean[a]).alias(f"{a}_mean") for a in AXES],
        *[F.when(single, F.max(f"{a}_sd")).otherwise(F.sqrt(F.greatest(spread[a], F.lit(0.0)) / (n - 1))).alias(f"{a}_sd") for a in AXES])


def clock_skew(readings: DataFrame) -> DataFrame:
    """Per device (NULL is one device): how far arrival lies behind reading time, in seconds.

    Counts, extremes and exact quantiles; a negative skew is a clock that runs ahead.
    """
    # A text key that keeps a NULL device apart from every name.
    key = F.coalesce(F.concat(F.lit("="), "device_id"), F.lit(""))
    skew = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1_000_000
    rows = readings.select(key.alias("_key"), skew.alias("value"))
    spread = exact_quantiles(rows, ["_key"], [0.5, 0.95, 0.99, 0.999], few_groups=False).drop("n")
    totals = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") < 0).alias("n_ahead"),
                                      F.min("value").alias("min_s"), F.max("value").alias("max_s"))
    device = F.when(F.col("_key") != "", F.substring("_key", 2, 1 << 20))
    return totals.join(spread, "_key").select(device.alias("device_id"), "n", "n_ahead", "min_s", F.col("q0").alias("p50_s"), F.col("q1").alias("p95_s"),
                                              F.col("q2").alias("p99_s"), F.col("q3").alias("p999_s"), "max_s")


def on_time(readings: DataFrame, size_seconds: int = 5, max_delay_seconds: int = 3600) -> DataFrame:
    """Readings that arrived at most ``max_delay_seconds`` after the end of their window."""
    window_end = F.timestamp_seconds((F.floor(F.unix_seconds("ts") / size_seconds) + 1) * size_seconds)
    return readings.where(F.col("arrival_ts") <= window_end + F.expr(f"INTERVAL {int(max_delay_seconds)} SECONDS"))


def recording_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of recording lines, labelled from ``RawData/SUBJECT/FOLDER/NAME_EPOCHMS.csv``.

    Headers, blank lines and anything else that is not ``time,x,y,z`` are skipped. Readings of a file with
    another kind of path have no start, activity or position.
    """
    path = F.col("file_path")
    pattern = r"RawData/([^/]+)/([^/]+)/([^/]+)_([0-9]+)\.csv$"
    folder_parts = F.split(F.regexp_extract(path, pattern, 2), "[_-]")
    name = F.lower(F.regexp_extract(path, pattern, 3))
    activity = None
    for raw, short in RECORDING_ACTIVITIES.items():
        activity = F.when(name == raw, F.lit(short)) if activity is None else activity.when(name == raw, F.lit(short))
    labelled = lines.select(
        "file_path", "line_no", "line",
        F.regexp_extract(path, pattern, 1).alias("subject"), activity.alias("activity"),
        F.lower(F.get(folder_parts, 1)).alias("orientation"), F.lower(F.get(folder_parts, 2)).alias("position"),
        F.timestamp_millis(F.regexp_extract(path, pattern, 4).try_cast("bigint")).alias("start"))
    parsed = with_reading(labelled, "line", wrapped=False).drop("line")
    return parsed.where(F.col("reason").isNull()).drop("reason")


def label_code(activity: F.Column) -> F.Column:
    expr = None
    for name, code in LABEL_CODES.items():
        expr = F.when(activity == name, F.lit(code)) if expr is None else expr.when(activity == name, F.lit(code))
    return expr


def block_features(readings: DataFrame, rows: int = 15, lines_per_bucket: int = 4096) -> DataFrame:
    """Per recording: disjoint blocks of ``rows`` consecutive readings (by line number),
    short tail dropped, each summarised by per-axis mean and sample SD."""
    numbered = running_total(readings.withColumn("_bucket", F.floor(F.col("line_no") / lines_per_bucket)),
                             ["file_path"], ["line_no"], "_bucket", F.lit(1), "_k")
    blocks = numbered.withColumn("block", F.floor((F.col("_k") - 1) / rows).cast("bigint"))
    aggs = [F.avg(a).alias(f"{a}_mean") for a in AXES] + [F.stddev_samp(a).alias(f"{a}_sd") for a in AXES]
    summary = blocks.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("_n"), *aggs,
        F.first("activity").alias("activity"), F.first("position").alias("position"),
        F.first("subject").alias("subject"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return summary.where(F.col("_n") == rows).select(
        "file_path", "block", *[f"{a}_mean" for a in AXES], *[f"{a}_sd" for a in AXES],
        label_code(F.col("activity")).alias("label"), "activity", "position", "subject", "first_ts", "last_ts")
