"""Live views of the sensor feed, drift against training data, and delivery of a topic in offset order."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylark.operators import ml, profiling, sensors
from skylark.plans import activity, models
from skylark.sources import message_log
from skylark.sources.tables import SENSOR_FEED, read_table
from skylark.streaming import arrivals, replay


def _good(spark, base_dir):
    return sensors.parsed_messages(read_table(spark, base_dir, "sensor_feed")).where("reason IS NULL")


def test_arrival_windows_from_shuffled_files_equal_one_aggregate(spark, sf_tiny, scratch_dir):
    read_table(spark, sf_tiny, "sensor_feed").repartition(3, F.rand(5)).write.parquet(scratch_dir + "/feed")

    def run():
        feed = spark.readStream.schema(SENSOR_FEED).option("maxFilesPerTrigger", 1).parquet(scratch_dir + "/feed")
        arrivals.start(feed, {}, scratch_dir + "/out", scratch_dir + "/checkpoint").awaitTermination()
        return {r.window_start: r for r in arrivals.read_windows(spark, scratch_dir + "/out", []).collect()}

    got = run()
    assert spark.read.parquet(scratch_dir + "/out/windows").select("batch_id").distinct().count() == 3
    rows = _good(spark, sf_tiny).toPandas()
    expected = rows.groupby(rows.arrival_ts.dt.floor("5s"))
    assert len(got) == len(expected)
    for start, group in expected:
        row = got[start.to_pydatetime()]
        assert row.n == len(group) and row.last_ts == group.ts.max().to_pydatetime()
        for axis in "xyz":
            assert row[f"{axis}_sd"] == pytest.approx(group[axis].std() if len(group) > 1 else 0.0, abs=1e-6)
    assert run() == got


def test_live_model_comparison_laws_and_quality(spark, sf_small, scratch_dir):
    table = activity.live_model_comparison(spark, sf_small).toPandas()
    assert table.window_start.is_unique and table.n.sum() == _good(spark, sf_small).count()
    assert set(table.decision_tree) | set(table.random_forest) | set(table.logistic_regression) <= {"run", "walk", "stand"}
    assert (table.agree == ((table.decision_tree == table.random_forest) & (table.random_forest == table.logistic_regression))).all()
    known = ml.usable_rows(read_table(spark, sf_small, "motion_features")).select("activity", *ml.FEATURES)
    judged = arrivals.add_predictions(models.train_models(spark, sf_small, scratch_dir + "/models"), known).toPandas()
    for name in ml.MODEL_NAMES:
        assert (judged[name] == judged.activity).mean() >= 0.9


def test_arrival_window_activity_writes_one_line_per_window(spark, sf_tiny):
    table = activity.arrival_window_activity(spark, sf_tiny).toPandas()
    assert table.window_start.is_unique and table.n.sum() == _good(spark, sf_tiny).count()
    local = (table.last_ts + dt.timedelta(hours=7)).dt.strftime("%Y-%m-%d %H:%M:%S")
    assert (table.line == local + ", " + table.activity).all()


def test_every_subject_is_tested_on_models_that_never_saw_them(spark, sf_small):
    table = models.cross_validate_by_subject(spark, sf_small).toPandas()
    rows = ml.usable_rows(read_table(spark, sf_small, "motion_features")).where("subject IS NOT NULL")
    used, subjects = rows.count(), rows.select("subject").distinct().count()
    assert set(table.model) == set(ml.MODEL_NAMES) and (table.n_train + table.n_test == used).all()
    assert (table.groupby("model").n_test.sum() == used).all() and (table.groupby("model").n_subjects.sum() == subjects).all()
    assert (table[(table.n_train >= 200) & (table.n_test >= 200)].accuracy >= 0.9).all()


def test_one_subject_leaves_nothing_to_train_on(spark):
    rows = spark.createDataFrame([(n, "ana", "run", 1, 1.0, 1.0, 1.0) for n in range(5)],
                                 "window_id long, subject string, activity string, label int, x_sd double, y_sd double, z_sd double")
    assert ml.cross_validate(rows, "subject").count() == 0
    assert ml.cross_validate(rows.limit(0), "subject").count() == 0


def _share_gap(live, known):
    points = np.concatenate([live, known])
    share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
    return np.abs(share(live) - share(known)).max()


def test_share_gap_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    known = {"a": rng.normal(size=300).round(1), "b": np.array([2.0, 3.0])}
    live = {(1, "a"): rng.normal(0.4, 2, 200).round(1), (2, "a"): known["a"], (3, "a"): np.array([99.0]), (4, "a"): np.array([-99.0, 0.0]),
            (1, "b"): np.array([1.0, 2.0]), (1, "c"): np.array([5.0])}
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = profiling.largest_share_gap(
        table([(d, f, float(v)) for (d, f), values in live.items() for v in values], "day int, feature string, value double"),
        table([(f, float(v)) for f, values in known.items() for v in values], "feature string, value double"), "day")
    rows = {(r.day, r.feature): r for r in got.collect()}
    assert set(rows) == set(live) and rows[1, "c"].distance is None
    for (day, feature), values in live.items():
        assert rows[day, feature].n == len(values)
        if feature in known:
            assert rows[day, feature].distance == pytest.approx(_share_gap(values, known[feature]))
    assert rows[1, "b"].distance == 0.5 and rows[2, "a"].distance == 0


def test_topic_is_delivered_in_offset_order_across_a_restart(spark, odd_dir, scratch_dir):
    feed = read_table(spark, odd_dir, "text_feed")
    for part in (feed.where("offset < 900"), feed):
        message_log.append(spark, part.repartition(5, F.rand(3)), scratch_dir + "/log", keep_null=True)
        for _ in range(2):
            message_log.run_to_end(replay.start_delivery(message_log.stream(spark, scratch_dir + "/log", 700), scratch_dir + "/out", scratch_dir + "/checkpoint"))
    got = replay.read_delivered(spark, scratch_dir + "/out")
    assert got.drop("batch").exceptAll(feed.distinct()).count() == 0 and got.count() == feed.select("offset").distinct().count()
    ranges = got.groupBy("batch").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).orderBy("batch").collect()
    assert [r.batch for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) > 2
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))
