"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema avoids a schema-inference pass over the data and
keeps column types stable when upstream files drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skylark.session import table_path, use_utc

TEXT_FEED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SENSOR_FEED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

RECORDING_LINES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MOTION_FEATURES = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("x_mean", T.DoubleType()),
    T.StructField("y_mean", T.DoubleType()),
    T.StructField("z_mean", T.DoubleType()),
    T.StructField("x_sd", T.DoubleType()),
    T.StructField("y_sd", T.DoubleType()),
    T.StructField("z_sd", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("activity", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("subject", T.StringType()),
])

HOLDOUT_SCORES = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

GAME_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("client_seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("points", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

OBJECT_POSITIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("frame", T.LongType()),
    T.StructField("object_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
])

SCORE_FEED = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SCORE_HISTORY = T.StructType([
    T.StructField("time_stamp", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("date", T.DateType()),
])

SCHEMAS = {
    "text_feed": TEXT_FEED,
    "sensor_feed": SENSOR_FEED,
    "recording_lines": RECORDING_LINES,
    "motion_features": MOTION_FEATURES,
    "holdout_scores": HOLDOUT_SCORES,
    "game_events": GAME_EVENTS,
    "object_positions": OBJECT_POSITIONS,
    "score_feed": SCORE_FEED,
    "score_history": SCORE_HISTORY,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    ``base_dir`` holds the table as one file ``<name>.parquet``, as a folder of that name with part files, or
    as several of either (``<name>*.parquet``). New ones are picked up as they arrive, so the same call serves
    a landing folder.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
