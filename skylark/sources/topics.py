"""Message topics: Kafka when its connector is available, Parquet folders otherwise.

Both forms carry the same columns (``topic, value, arrival_ts`` and a position
column), so every job takes either. Kafka offsets order messages only within a
partition, so producers should key messages by device or player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import StreamingQuery

MESSAGE_COLUMNS = ["offset", "topic", "value", "arrival_ts"]


def kafka_options(servers: str, topic: str | None = None, pattern: str | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Source options for one topic or a subscription pattern (``/scores/#`` style trees map
    to a regular expression such as ``scores(\\..*)?``)."""
    opts = {"kafka.bootstrap.servers": servers, "startingOffsets": "earliest"}
    if topic:
        opts["subscribe"] = topic
    if pattern:
        opts["subscribePattern"] = pattern
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """A Kafka stream with the message columns (the value decoded from UTF-8)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(**options)).load()
    return raw.select(F.col("offset"), F.col("topic"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string").alias("key"))


def write_topic(messages: DataFrame, path: str) -> None:
    """Append unkeyed UTF-8 messages (``topic, value``) to a file-backed topic."""
    messages.select("topic", "value").withColumn("published_at", F.current_timestamp()) \
        .write.mode("append").parquet(path)


def write_kafka_stream(messages: DataFrame, servers: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream of ``topic, value`` rows to Kafka (unkeyed, UTF-8)."""
    return (messages.select("topic", F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint).start())


def read_file_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Times keep their microseconds on the way through JSON.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def events_to_messages(events: DataFrame, received: str = "ingest_ts") -> DataFrame:
    """``offset, arrival_ts, value``: one message for all events received in the same microsecond, as a JSON array.

    Events without a time of receipt are left out.
    """
    rows = F.to_json(F.collect_list(F.struct(*events.columns)), JSON_TIMES)
    return events.where(F.col(received).isNotNull()).groupBy(F.unix_micros(received).alias("offset")) \
        .agg(F.first(received).alias("arrival_ts"), rows.alias("value"))


def messages_to_events(messages: DataFrame, schema: StructType) -> DataFrame:
    """The events of :func:`events_to_messages`."""
    rows = F.from_json("value", ArrayType(schema), JSON_TIMES)
    return messages.select(F.explode(rows).alias("_event")).select("_event.*")
