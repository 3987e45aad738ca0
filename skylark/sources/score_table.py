"""The all-time score table: create, keyed append, scan and reset.

The table lives in the session catalog. Appends are keyed on
``(time_stamp, name)``: rows whose key is already present are skipped, so
re-running an append with the same input changes nothing. The check is an
anti-join, which is exact for a single writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.sources.tables import SCORE_HISTORY

SCORE_COLUMNS = "time_stamp BIGINT, name STRING, score BIGINT, date DATE"
SCORE_KEY = ["time_stamp", "name"]


def create_score_table(spark: SparkSession, table: str) -> None:
    """Create the table if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SCORE_COLUMNS}) USING parquet")


def scan_scores(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def append_new_scores(spark: SparkSession, table: str, scores: DataFrame) -> int:
    """Append rows whose ``(time_stamp, name)`` is not in the table yet; returns how many.

    Several new rows sharing a key keep the highest score. The rows to add are
    checkpointed first, so the write never reads the table it is appending to.
    """
    create_score_table(spark, table)
    new = (scores.groupBy(*SCORE_KEY).agg(F.max("score").alias("score"), F.first("date").alias("date"))
           .select([F.col(f.name).cast(f.dataType) for f in SCORE_HISTORY.fields]))
    present_keys = spark.table(table).select(*SCORE_KEY).distinct()
    to_add = new.join(present_keys, SCORE_KEY, "left_anti").checkpoint(eager=True)
    added = to_add.count()
    if added:
        to_add.write.insertInto(table)
    return added


def reset_score_table(spark: SparkSession, table: str) -> None:
    """Drop the table if it exists and recreate it empty."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_score_table(spark, table)


def job_database(spark: SparkSession, location: str, name: str) -> str:
    """A database placed at ``location`` for one job's tables; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
