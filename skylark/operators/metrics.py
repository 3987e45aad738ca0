"""Classifier evaluation from (model, label, prediction) rows.

Everything is an aggregate over the prediction rows (partial + final hash
aggregate), so the work is spread however many predictions there are; only the
per-class tables, whose size is bounded by the number of classes, are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Activity codes of the tree models and of logistic regression.
TREE_CODES = {0.0: "walk", 1.0: "run", 2.0: "stand"}
LOGISTIC_CODES = {1.0: "run", 2.0: "walk", 3.0: "stand"}
MODEL_CODES = {"decision_tree": TREE_CODES, "random_forest": TREE_CODES,
               "logistic_regression": LOGISTIC_CODES}


def decode(model: Column, code: Column, codes: dict[str, dict[float, str]] = MODEL_CODES) -> Column:
    """Activity name of ``code`` under ``model``'s encoding; NULL for unknown models or codes."""
    expr = None
    for name, mapping in codes.items():
        for value, activity in mapping.items():
            cond = (model == F.lit(name)) & (code == F.lit(value))
            expr = F.when(cond, F.lit(activity)) if expr is None else expr.when(cond, F.lit(activity))
    return expr


def decode_predictions(scores: DataFrame) -> DataFrame:
    """``window_id, model, actual, predicted, correct`` with names per model encoding."""
    actual = decode(F.col("model"), F.col("label"))
    predicted = decode(F.col("model"), F.col("prediction"))
    return scores.select("window_id", "model", actual.alias("actual"), predicted.alias("predicted"),
                         (actual == predicted).alias("correct"))


def confusion_matrix(pred: DataFrame, group: str = "model", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``group, actual, predicted, n`` over every pair of the group's classes, zeros included."""
    classes = (pred.select(group, F.col(label).alias("c"))
               .unionByName(pred.select(group, F.col(prediction).alias("c"))).distinct())
    grid = (classes.withColumnRenamed("c", "actual")
            .join(classes.withColumnRenamed("c", "predicted"), group))
    counts = pred.groupBy(group, F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
                 .agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, [group, "actual", "predicted"], "left")
            .select(group, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def accuracy(pred: DataFrame, group: str = "model", label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """``group, n, n_correct, accuracy, test_error``."""
    return (pred.groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n"))
            .withColumn("test_error", F.lit(1.0) - F.col("accuracy")))


def overall_metrics(pred: DataFrame, group: str = "model", label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Micro-averaged precision, recall and F1 (each row counts once, so all equal accuracy)."""
    totals = (pred.groupBy(group)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col(label) == F.col(prediction)).alias("tp")))
    precision = F.col("tp") / F.col("n")
    recall = F.col("tp") / F.col("n")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return totals.select(group, precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def class_metrics(pred: DataFrame, group: str = "model", label: str = "label",
                  prediction: str = "prediction", beta: float = 1.0, class_col: str = "class") -> DataFrame:
    """Per group and class: precision, recall and F-measure; any 0/0 gives 0."""
    actual = pred.groupBy(group, F.col(label).alias(class_col)).agg(
        F.count(F.lit(1)).alias("n_actual"),
        F.count_if(F.col(label) == F.col(prediction)).alias("tp"))
    predicted = pred.groupBy(group, F.col(prediction).alias(class_col)).agg(
        F.count(F.lit(1)).alias("n_predicted"))
    joined = actual.join(predicted, [group, class_col], "full")
    tp = F.coalesce("tp", F.lit(0))
    precision = _ratio(tp, F.coalesce("n_predicted", F.lit(0)))
    recall = _ratio(tp, F.coalesce("n_actual", F.lit(0)))
    b2 = F.lit(beta * beta)
    f = _ratio((1 + b2) * precision * recall, b2 * precision + recall)
    return joined.select(group, class_col, precision.alias("precision"), recall.alias("recall"),
                         f.alias("f"))


def compare_models(scores: DataFrame) -> DataFrame:
    """Per activity and model: F1 on the decoded hold-out rows and its rank among models."""
    decoded = scores.select("model", decode(F.col("model"), F.col("label")).alias("actual"),
                            decode(F.col("model"), F.col("prediction")).alias("predicted"))
    per_class = class_metrics(decoded, label="actual", prediction="predicted", class_col="activity")
    ranked = per_class.where(F.col("activity").isNotNull()).select("activity", "model", F.col("f").alias("f1"))
    w = Window.partitionBy("activity").orderBy(F.desc("f1"))
    return ranked.withColumn("rank", F.rank().over(w).cast("int"))
