"""Jobs over predicted device activity: spans, daily minutes and the live mixed-device view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import activity as ops
from skylark.operators import ml, sensors
from skylark.plans.models import train_models
from skylark.session import job_dir
from skylark.sources.tables import read_table, stream_table
from skylark.streaming import arrivals
from skylark.streaming.windows import predict_windows, start_quarantine


def predicted_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the prediction log: on-time good readings, per-device windows, scored."""
    model = ops.fit_activity_model(read_table(spark, base_dir, "motion_features"))
    readings = sensors.on_time(sensors.good_readings(read_table(spark, base_dir, "sensor_feed")))
    return predict_windows(model, sensors.window_features(readings))


def activity_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's consecutive windows of one predicted activity merged into spans."""
    return ops.activity_spans(predicted_windows(spark, base_dir)) \
        .select("device_id", "activity", "span_start", "span_end", "n_windows")


def device_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes of each predicted activity per device and UTC day."""
    return ops.daily_activity(predicted_windows(spark, base_dir))


def arrival_window_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity per 5-second arrival window over all devices, with its ``time, activity`` line, from the
    feed read as a stream. Every message counts, retries included."""
    out = job_dir(spark, "arrival_window_activity")
    model = ops.fit_activity_model(read_table(spark, base_dir, "motion_features"))
    models = {"activity": ml.save_model(model, out + "/model")}
    arrivals.start(stream_table(spark, base_dir, "sensor_feed"), models, out, out + "/checkpoint").awaitTermination()
    local = F.date_format(F.col("last_ts") + F.expr("INTERVAL 7 HOURS"), "yyyy-MM-dd HH:mm:ss")
    return arrivals.read_windows(spark, out, list(models)) \
        .select("window_start", "n", "last_ts", "activity", F.concat(local, F.lit(", "), F.col("activity")).alias("line"))


def live_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the three activity models make of each 5-second arrival window, and whether they agree.

    Bad messages are set aside in a table of their own.
    """
    out = job_dir(spark, "live_model_comparison")
    models = train_models(spark, base_dir, out + "/models")
    bad = start_quarantine(stream_table(spark, base_dir, "sensor_feed"), out + "/quarantine", out + "/checkpoint/quarantine")
    arrivals.start(stream_table(spark, base_dir, "sensor_feed"), models, out, out + "/checkpoint/windows").awaitTermination()
    bad.awaitTermination()
    tree, forest, logistic = (F.col(name) for name in ml.MODEL_NAMES)
    return arrivals.read_windows(spark, out, ml.MODEL_NAMES).withColumn("agree", (tree == forest) & (forest == logistic))
