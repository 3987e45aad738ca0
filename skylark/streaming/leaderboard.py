"""Live leaderboard from the score channel.

Messages are parsed once; bad ones go to a quarantine file sink. Good ones
feed a keyed streaming aggregate (one state row per name: latest score by
arrival then offset, first and last seen) in update mode. Each micro-batch
appends the changed names to a version log partitioned by batch id; the board
is the top ``n`` of the newest version of every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.operators import scores as ops
from skylark.sources.sinks import latest_per_key, overwrite_partitions, read_compacted


def start(feed: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
          available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    parsed = ops.parse_score_messages(feed)
    bad = parsed.where(~F.col("ok")).select("offset", "arrival_ts", "topic", "reason")
    q_bad = (bad.writeStream.format("parquet").option("path", quarantine_path)
             .option("checkpointLocation", checkpoint + "/quarantine"))
    latest = ops.latest_scores(parsed.where(F.col("ok")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), log_path, ["batch_id"])

    q_latest = (latest.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint + "/latest"))
    if available_now:
        q_bad, q_latest = q_bad.trigger(availableNow=True), q_latest.trigger(availableNow=True)
    else:
        q_bad, q_latest = q_bad.trigger(processingTime="1 second"), q_latest.trigger(processingTime="1 second")
    return q_bad.start(), q_latest.start()


def current_board(spark: SparkSession, log_path: str, n: int = 3, snapshot_root: str | None = None) -> DataFrame:
    latest = (read_compacted(spark, log_path, ["name"], snapshot_root) if snapshot_root
              else latest_per_key(spark.read.parquet(log_path), ["name"]))
    return ops.leaderboard(latest, n)
