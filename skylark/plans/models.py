"""Jobs training and evaluating activity classifiers on the window-feature table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import metrics
from skylark.operators import ml
from skylark.session import cut_lineage, job_dir
from skylark.sources.sinks import materialize
from skylark.sources.tables import read_table


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "motion_features")


def train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each distinct window id on the train (70%) or test side, repeatably."""
    ids = _features(spark, base_dir).select("window_id").distinct()
    return ml.with_split(ids, seed=seed)


def undersample_walk(spark: SparkSession, base_dir: str, fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """40% of walk windows (all copies of a window together); other classes whole."""
    return ml.undersample(_features(spark, base_dir), "activity", {"walk": fraction}, seed=seed)


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows with an activity; their counts fix the label codes, whatever the split."""
    return _features(spark, base_dir).where(F.col("activity").isNotNull())


def _split(spark: SparkSession, base_dir: str, seed: int) -> DataFrame:
    return ml.with_split(ml.usable_rows(_features(spark, base_dir)), seed=seed)


def _train_one(spark: SparkSession, base_dir: str, kind: str, seed: int = 42) -> DataFrame:
    split = _split(spark, base_dir, seed)
    model = ml.fit_classifier(split.where("split = 'train'"), kind, seed=seed, labelled=_labelled(spark, base_dir))
    saved = ml.save_model(model, job_dir(spark, f"train_{kind}") + "/model")
    return ml.predictions(saved, split.where("split = 'test'"), kind).drop("activity")


def train_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-5 Gini tree on the SD features; predictions for the test split."""
    return _train_one(spark, base_dir, "decision_tree")


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-tree forest on the SD features; predictions for the test split."""
    return _train_one(spark, base_dir, "random_forest")


def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularised multinomial logistic regression; predictions for the test split."""
    return _train_one(spark, base_dir, "logistic_regression")


def train_models(spark: SparkSession, base_dir: str, path: str, seed: int = 42) -> dict[str, PipelineModel]:
    """The three models fitted on the train split, saved below ``path`` and loaded back."""
    train = cut_lineage(_split(spark, base_dir, seed).where("split = 'train'"))
    return {kind: ml.save_model(ml.fit_classifier(train, kind, seed=seed, labelled=_labelled(spark, base_dir)), f"{path}/{kind}")
            for kind in ml.MODEL_NAMES}


def cross_validate_by_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each model does on people it was not trained on, in five folds of whole subjects."""
    rows = ml.usable_rows(_features(spark, base_dir)).where(F.col("subject").isNotNull())
    return ml.cross_validate(rows, "subject", labelled=_labelled(spark, base_dir))


def train_and_evaluate(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Three models on one cached split, saved, with per-class hold-out metrics written out."""
    out = job_dir(spark, "train_and_evaluate")
    split = _split(spark, base_dir, seed).cache()
    try:
        train, test = split.where("split = 'train'"), split.where("split = 'test'")
        scored = []
        for kind in ml.MODEL_NAMES:
            saved = ml.save_model(ml.fit_classifier(train, kind, seed=seed, labelled=_labelled(spark, base_dir)), f"{out}/models/{kind}")
            pred = ml.predictions(saved, test, kind)
            scored.append(pred.select(F.lit(kind).alias("model"), F.col("activity").alias("actual"),
                                      F.col("predicted_activity").alias("predicted")))
        both = scored[0].unionByName(scored[1]).unionByName(scored[2])
        per_class = metrics.class_metrics(both, label="actual", prediction="predicted", class_col="activity")
        acc = metrics.accuracy(both, label="actual", prediction="predicted").select("model", "accuracy")
        table = (per_class.where(F.col("activity").isNotNull()).join(acc, "model")
                 .select("model", "activity", "precision", "recall", F.col("f").alias("f1"), "accuracy"))
        return materialize(table, f"{out}/metrics")
    finally:
        split.unpersist()
