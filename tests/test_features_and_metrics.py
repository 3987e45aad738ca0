from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skylark.operators import metrics, profiling
from skylark.plans import evaluation
from skylark.plans._sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result
METRIC_JOBS = ["confusion_matrix", "accuracy", "overall_metrics", "class_metrics", "compare_models",
               "decode_predictions"]


@pytest.mark.parametrize("name", METRIC_JOBS)
def test_metric_jobs_match_reference_sql(spark, sf_small, name):
    assert_same_rows(getattr(evaluation, name)(spark, sf_small), duckdb_result(reference_sql(name), sf_small))


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 100]], "activity string, x_sd double")
    row = profiling.box_stats(df, "activity", ["x_sd"]).first()
    assert (row.q1, row.median, row.q3) == (2.25, 3.5, 4.75)
    assert (row.lower_whisker, row.upper_whisker, row.n_outliers, row.n) == (1.0, 5.0, 1, 6)


def test_exact_quantiles_large_group_uses_brackets(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    vals = [float(x) for x in rng.normal(size=3000).round(2)]  # many ties
    df = spark.createDataFrame([("g", v) for v in vals], "k string, value double")
    got = profiling.exact_quantiles(df, ["k"], [0.1, 0.5, 0.9], accuracy=500).first()
    for p, q in [(0.1, got.q0), (0.5, got.q1), (0.9, got.q2)]:
        assert q == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_exact_quantiles_of_small_groups(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    groups = {f"g{n}": [float(x) for x in rng.normal(size=n).round(1)] for n in range(1, 41)}
    df = spark.createDataFrame([(k, v) for k, vals in groups.items() for v in vals], "k string, value double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]
    for row in profiling.exact_quantiles(df, ["k"], probs).collect():
        assert row.n == len(groups[row.k])
        assert [row[f"q{i}"] for i in range(6)] == pytest.approx([float(q) for q in np.quantile(groups[row.k], probs)], abs=1e-9), row.k


def test_histogram_worked_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(11)], "activity string, x_sd double")
    rows = profiling.histogram(df, "activity", ["x_sd"]).orderBy("bin").collect()
    assert [r.n for r in rows] == [1] * 9 + [2]
    const = spark.createDataFrame([("a", 5.0), ("a", 5.0)], "activity string, x_sd double")
    assert [r.n for r in profiling.histogram(const, "activity", ["x_sd"]).orderBy("bin").collect()] == [2] + [0] * 9


def test_outlier_worked_example(spark):
    df = spark.createDataFrame([(i, 0.0 if i < 11 else 12.0) for i in range(12)], "window_id long, x_sd double")
    z = {r.window_id: r.x_sd_z for r in profiling.zscores(df, ["x_sd"]).collect()}
    assert z[11] == pytest.approx(3.316625, abs=1e-6)
    kept = profiling.drop_outliers(df, ["x_sd"]).collect()
    assert sorted(r.window_id for r in kept) == list(range(11))


@pytest.mark.parametrize("model,order,matrix,acc,f1", [
    ("decision_tree", [0.0, 1.0, 2.0], [[1087, 30, 13], [113, 1094, 0], [17, 0, 654]], 0.942487,
     {"walk": 0.926289, "run": 0.938653, "stand": 0.977578}),
    ("random_forest", [0.0, 1.0, 2.0], [[1085, 32, 13], [105, 1102, 0], [17, 0, 654]], 0.944481,
     {"walk": 0.928541, "run": 0.941478, "stand": 0.977578}),
    ("logistic_regression", [1.0, 2.0, 3.0], [[1140, 67, 0], [50, 1063, 17], [0, 7, 664]], 0.953125,
     {"walk": 0.937803, "run": 0.951189, "stand": 0.982249}),
])
def test_recorded_confusion_matrices_give_recorded_metrics(spark, model, order, matrix, acc, f1):
    rows = []
    wid = 0
    for i, actual in enumerate(order):
        for j, predicted in enumerate(order):
            for _ in range(matrix[i][j]):
                rows.append((wid, model, actual, predicted))
                wid += 1
    pred = spark.createDataFrame(rows, "window_id long, model string, label double, prediction double")
    assert metrics.accuracy(pred).first().accuracy == pytest.approx(acc, abs=1e-6)
    overall = metrics.overall_metrics(pred).first()
    assert overall.precision == overall.recall == overall.f1 == pytest.approx(acc, abs=1e-6)
    ranked = {r.activity: r.f1 for r in metrics.compare_models(pred).collect()}
    for activity, value in f1.items():
        assert ranked[activity] == pytest.approx(value, abs=1e-6)
    cm = metrics.confusion_matrix(pred)
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == len(rows)
