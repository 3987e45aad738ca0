from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylark.operators import periods, sensors
from skylark.sources.recordings import read_recording_files


FEED = "offset long, device_id string, value string, arrival_ts timestamp"
T0 = dt.datetime(2024, 1, 1, 0, 0, 5)


def test_payload_rules_and_quarantine(spark):
    values = ["b'2024-01-01 07:00:00,5E-4,2,3,extra'", "2024-01-01 07:00:01,1,2", "2024-01-01 07:00:01,oops,1,2",
              "2024-01-01 07:00:01,NaN,1,2", "2024-01-01 07:00:01,inf,1,2", "2024-02-30 07:00:01,1,2,3",
              None, "2024-01-01 07:00:02;1;2;3", "2024-01-01 07:00:02,1.2.3,1,1", " 2024-01-01 07:00:03 , 1 ,2, 3e1"]
    feed = spark.createDataFrame([(i, "d1", v, T0) for i, v in enumerate(values)], FEED)
    good = {r.offset: r for r in sensors.good_readings(feed).collect()}
    assert set(good) == {0, 9}
    assert (good[0].x, good[0].y, good[0].z) == (0.0005, 2.0, 3.0)
    assert good[0].ts == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert good[9].z == 30.0
    bad = {r.offset: r.reason for r in sensors.quarantined(feed).collect()}
    assert set(bad) == set(range(1, 9))
    assert bad[1] == "too few fields" and bad[5] == "bad time" and bad[6] == "null value"


def test_bad_row_does_not_lose_its_window(spark):
    rows = [(0, "d", "2024-01-01 07:00:00,1,0,0", T0), (1, "d", "2024-01-01 07:00:01,2,0,0", T0),
            (2, "d", "2024-01-01 07:00:02,oops,0,0", T0), (3, "d", "2024-01-01 07:00:03,3,0,0", T0),
            (4, "d", "2024-01-01 07:00:03,3,0,0", T0)]  # the last one is a producer retry
    w = sensors.window_features(sensors.good_readings(spark.createDataFrame(rows, FEED))).first()
    assert (w.n, w.x_mean, w.x_sd) == (3, 2.0, 1.0)


def test_single_reading_window_has_zero_sd(spark):
    w = sensors.window_features(sensors.good_readings(spark.createDataFrame(
        [(0, None, "2024-01-01 07:00:00,1,2,3", T0)], FEED))).first()
    assert (w.device_id, w.n, w.x_sd, w.y_sd, w.z_sd) == (None, 1, 0.0, 0.0, 0.0)


def test_block_of_seventeen_keeps_one_block(spark):
    lines = [(i, "RawData/u1/Walking_headup_front/Walking_1700000000000.csv", i + 1,
              f"2024-01-01 07:00:{i:02d},{i + 1},0,0") for i in range(17)]
    df = spark.createDataFrame(lines, "row_id long, file_path string, line_no int, line string")
    blocks = sensors.block_features(sensors.recording_readings(df), lines_per_bucket=4).collect()
    assert len(blocks) == 1
    b = blocks[0]
    assert (b.x_mean, round(b.x_sd, 6), b.label, b.activity, b.position, b.subject) == \
        (8.0, 4.472136, 2, "walk", "front", "u1")


def test_recording_files_round_trip(spark, scratch_dir):
    import os
    folder = os.path.join(scratch_dir, "RawData", "u7", "running-headdown_back")
    os.makedirs(folder)
    body = "time,x,y,z\n2024-01-01 07:00:00,1,2,3\n2024-01-01 07:00:00,4,5,6\n"
    with open(os.path.join(folder, "Running_1704067200000.csv"), "w") as fh:
        fh.write(body)
    lines = read_recording_files(spark, scratch_dir)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == \
        [(1, "time,x,y,z"), (2, "2024-01-01 07:00:00,1,2,3"), (3, "2024-01-01 07:00:00,4,5,6")]
    readings = sensors.recording_readings(lines.withColumn("row_id", F.lit(0))).collect()
    assert len(readings) == 2
    r = readings[0]
    assert (r.subject, r.activity, r.orientation, r.position) == ("u7", "run", "headdown", "back")
    assert r.start == dt.datetime(2024, 1, 1, 0, 0, 0)


def test_any_range_of_days_comes_from_the_stored_summaries(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [(dt.date(2024, 3, 1) + dt.timedelta(days=int(d)), "g", float(v)) for d, v in zip(rng.integers(0, 20, 20_000), rng.normal(size=20_000))]
    rows += [(dt.date(2024, 3, 1), "g", float("nan")), (dt.date(2024, 3, 1), "g", None)]
    periods.daily_summaries(spark.createDataFrame(rows, "day date, k string, value double"), ["k"]).write.parquet(scratch_dir + "/daily")
    stored = spark.read.parquet(scratch_dir + "/daily")
    assert stored.count() == 20
    first, last = dt.date(2024, 3, 4), dt.date(2024, 3, 15)
    row = periods.box_between(stored, ["k"], first, last).first()
    values = np.array([v for d, _, v in rows if first <= d <= last])
    assert row.n == len(values) and (row.lowest, row.highest) == (values.min(), values.max())
    assert all(abs(np.mean(values <= q) - p) <= 0.01 for p, q in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)))


def test_a_file_in_another_folder_does_not_stop_the_job(spark):
    lines = [(1, "RawData/ana/Walking_headup_front/Walking_1709251200000.csv", 1, "2024-03-01 07:00:00,1,2,3"),
             (2, "elsewhere/notes.csv", 1, "2024-03-01 07:00:00,1,2,3"), (3, "RawData/ana/Walking_headup_front/Walking.csv", 1, "2024-03-01 07:00:00,1,2,3")]
    rows = sensors.recording_readings(spark.createDataFrame(lines, "row_id long, file_path string, line_no int, line string")).collect()
    assert sorted((r.file_path, r.activity, r.start is None) for r in rows) == sorted(zip([line[1] for line in lines], ["walk", None, None], [False, True, True]))
