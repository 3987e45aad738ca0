"""Activity predictions per device window, merged into spans and daily totals."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.stats import utc_day
from skylark.operators import ml
from skylark.operators.scan import running_total, with_previous

WINDOW_SECONDS = 5


def fit_activity_model(features: DataFrame) -> PipelineModel:
    """Logistic regression on every usable feature row (three SD features, codes 1-3)."""
    return ml.fit_classifier(ml.usable_rows(features), "logistic_regression")


def activity_spans(predicted: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Maximal runs of a device's windows with one activity, each starting exactly one window
    after the previous. The per-device scan is split by UTC day (see ``operators.scan``)."""
    df = predicted.withColumn("_day", F.floor(F.unix_seconds("window_start") / 86400))
    df = with_previous(df, ["device_id"], ["window_start"], "_day", ["activity", "window_start"])
    gap = F.unix_seconds("window_start") - F.unix_seconds("prev_window_start")
    starts = (~F.col("prev_exists") | (F.col("prev_activity") != F.col("activity"))
              | F.col("prev_activity").isNull() | (gap != window_seconds))
    df = running_total(df, ["device_id"], ["window_start"], "_day", starts.cast("long"), "_span")
    return df.groupBy("device_id", "_span").agg(
        F.first("activity").alias("activity"), F.min("window_start").alias("span_start"),
        (F.max("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("span_end"),
        F.count(F.lit(1)).alias("n_windows")).drop("_span")


def daily_activity(predicted: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Windows and minutes of each predicted activity per device and UTC day."""
    return predicted.groupBy("device_id", utc_day("window_start").alias("day"), "activity").agg(
        F.count(F.lit(1)).alias("n_windows")).withColumn(
        "minutes", F.col("n_windows") * F.lit(window_seconds / 60.0))
