"""Jobs evaluating stored classifier outputs (one row per window and model)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.operators import metrics as ops
from skylark.sources.tables import read_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holdout_scores")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of each model in its own codes, zero cells included."""
    return ops.confusion_matrix(_scores(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and test error of each model."""
    return ops.accuracy(_scores(spark, base_dir))


def overall_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Micro-averaged precision, recall and F1 of each model."""
    return ops.overall_metrics(_scores(spark, base_dir))


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of each model."""
    return ops.class_metrics(_scores(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models ranked per activity by F1."""
    return ops.compare_models(_scores(spark, base_dir))


def decode_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels and predictions as activity names, per model encoding."""
    return ops.decode_predictions(_scores(spark, base_dir))
