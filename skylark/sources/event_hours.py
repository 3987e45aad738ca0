"""Game events of a stream, kept by the hour of their own time, so that a late one leads back to few others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.session import cut_lineage
from skylark.sources.sinks import overwrite_partitions
from skylark.sources.tables import GAME_EVENTS

HOUR = ["player", "hour"]
DAY_HOURS = 24
PLACE = [T.StructField("hour", T.LongType()), T.StructField("day", T.LongType()), T.StructField("batch_id", T.LongType())]
STORED = T.StructType([*GAME_EVENTS.fields, *PLACE])


def store_events(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the events of one micro-batch; returns the players' hours that they fall into."""
    hour = F.floor(F.unix_seconds("ts") / 3600)
    events = cut_lineage(batch.withColumns({"hour": hour, "day": F.floor(hour / DAY_HOURS), "batch_id": F.lit(batch_id).cast("long")}))
    # Few files per day, however many tasks the batch came from.
    overwrite_partitions(events.hint("rebalance", "day"), f"{path}/events", ["day", "batch_id"])
    return cut_lineage(events.select(*HOUR).distinct())


def read_hours(spark: SparkSession, path: str, hours: DataFrame, batch_id: int) -> DataFrame:
    """Stored events of the given players' hours; only the days and hours that occur are read."""
    wanted = [r[0] for r in hours.select("hour").distinct().collect()]
    return spark.read.schema(STORED).parquet(f"{path}/events") \
        .where(F.col("day").isin(sorted({h // DAY_HOURS for h in wanted})) & F.col("hour").isin(wanted) & (F.col("batch_id") <= batch_id)) \
        .join(hours.select(*HOUR).distinct(), HOUR, "left_semi").drop("day", "batch_id")
