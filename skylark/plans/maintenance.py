"""Jobs that land, archive, replay and maintain tables.

Each job works in its own fresh folder under the session's checkpoint root and
returns the table it produced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.functions.stats import utc_day
from skylark.operators import telemetry
from skylark.session import job_dir
from skylark.sources import message_log, score_table
from skylark.sources.landing import read_landed
from skylark.sources.sinks import overwrite_partitions
from skylark.sources.tables import GAME_EVENTS, SCHEMAS, read_table, stream_table
from skylark.streaming.landing import land_stream
from skylark.streaming.replay import chunk_summary

LANDED_TEXT = T.StructType([*SCHEMAS["text_feed"].fields, T.StructField("doc_second", T.TimestampType())])


def _with_doc_second(df: DataFrame) -> DataFrame:
    return df.select("offset", "arrival_ts", "value", F.date_trunc("second", "arrival_ts").alias("doc_second"))


def land_text_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text messages landed once per offset, with their whole-second document stamp.

    The feed is read as a stream and each micro-batch merged by offset.
    """
    out = job_dir(spark, "land_text_feed")
    landed = out + "/landed"
    query = land_stream(spark, stream_table(spark, base_dir, "text_feed"), landed, "offset", LANDED_TEXT,
                        out + "/checkpoint", prepare=_with_doc_second)
    query.awaitTermination()
    return read_landed(spark, landed, LANDED_TEXT)


def land_game_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game events landed once per event_id (late and repeated rows merged)."""
    out = job_dir(spark, "land_game_events")
    landed = out + "/landed"
    query = land_stream(spark, stream_table(spark, base_dir, "game_events"), landed, "event_id", GAME_EVENTS,
                        out + "/checkpoint")
    query.awaitTermination()
    return read_landed(spark, landed, GAME_EVENTS)


def archive_by_hour(feed: DataFrame, path: str) -> None:
    """Write raw messages unchanged into one folder per UTC arrival hour, replacing those folders."""
    stamped = feed.withColumn("arrival_date", utc_day("arrival_ts")) \
                  .withColumn("arrival_hour", F.floor(F.pmod(F.unix_seconds("arrival_ts"), 86400) / 3600).cast("int"))
    # Range partitioning keeps each hour's rows contiguous (few files per folder) while a busy hour
    # is still split over several tasks.
    spread = stamped.repartitionByRange("arrival_date", "arrival_hour", "offset")
    overwrite_partitions(spread, path, ["arrival_date", "arrival_hour"])


def archive_raw_sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sensor messages archived by arrival hour."""
    path = job_dir(spark, "archive_raw_sensor_messages") + "/archive"
    feed = read_table(spark, base_dir, "sensor_feed")
    archive_by_hour(feed, path)
    archived = spark.read.parquet(path)
    hour = F.timestamp_seconds(F.unix_seconds(F.col("arrival_date").cast("timestamp")) + F.col("arrival_hour") * 3600)
    return archived.groupBy(hour.alias("arrival_hour")).agg(F.count(F.lit(1)).alias("n_messages"))


def replay_text_feed(spark: SparkSession, base_dir: str, rows: int = 1000) -> DataFrame:
    """The text feed as an ordered message log that streams in chunks of 1,000 lines; one summary row per chunk."""
    path = job_dir(spark, "replay_text_feed") + "/log"
    message_log.append(spark, read_table(spark, base_dir, "text_feed"), path)
    return chunk_summary(message_log.read(spark, path), rows)


def _score_db(spark: SparkSession, name: str) -> str:
    folder = job_dir(spark, name)
    return score_table.job_database(spark, folder + "/db", f"skylark_{name}_{uuid.uuid4().hex[:8]}")


def record_final_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive final scores of finished games appended to the score table by new key only.

    The table starts as a copy of the stored score history.
    """
    table = _score_db(spark, "record_final_scores") + ".score_history"
    score_table.create_score_table(spark, table)
    read_table(spark, base_dir, "score_history").write.insertInto(table)
    events = telemetry.assign_games(read_table(spark, base_dir, "game_events"))
    finals = telemetry.final_scores(telemetry.finished_counters(events)).checkpoint(eager=True)
    score_table.append_new_scores(spark, table, finals)
    return score_table.scan_scores(spark, table)


def reset_score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score table dropped and recreated empty."""
    table = _score_db(spark, "reset_score_table") + ".score_history"
    score_table.create_score_table(spark, table)
    read_table(spark, base_dir, "score_history").write.insertInto(table)
    score_table.reset_score_table(spark, table)
    return score_table.scan_scores(spark, table)
