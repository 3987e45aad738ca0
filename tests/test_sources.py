from __future__ import annotations

import os

import pytest

from skylark.plans import files as file_jobs
from skylark.plans._sql import reference_sql
from skylark.sources import files, topics
from skylark.sources.tables import MOTION_FEATURES
from tests.compare import assert_same_rows, duckdb_result


def test_read_lines_keeps_blank_lines_and_numbers_them(spark, scratch_dir):
    path = os.path.join(scratch_dir, "book.txt")
    with open(path, "w") as fh:
        fh.write("first line\n\n  third, with spaces\n")
    rows = [(r.line_no, r.value) for r in files.read_lines(spark, path).orderBy("line_no").collect()]
    assert rows == [(1, "first line"), (2, ""), (3, "  third, with spaces")]


def test_feature_csv_round_trip(spark, sf_small, scratch_dir):
    table = spark.read.parquet(f"{sf_small}/motion_features.parquet").drop("window_id")
    table.write.option("header", True).csv(scratch_dir + "/csv")
    back = files.read_feature_csv(spark, scratch_dir + "/csv")
    assert back.schema == files.FEATURE_CSV
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_file_topic_round_trip_and_kafka_options(spark, scratch_dir):
    msgs = spark.createDataFrame([("/scores", "ana: 3"), ("/scores", "bob: 1")], "topic string, value string")
    topics.write_topic(msgs, scratch_dir + "/topic")
    topics.write_topic(msgs.limit(1), scratch_dir + "/topic")
    assert topics.read_file_topic(spark, scratch_dir + "/topic").count() == 3
    opts = topics.kafka_options("h:9092", pattern=r"scores(\..*)?", max_offsets_per_trigger=1000)
    assert opts["subscribePattern"] == r"scores(\..*)?" and opts["maxOffsetsPerTrigger"] == "1000"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["publish_text_files", "load_feature_csv"])
def test_file_jobs_match_reference_sql(spark, sf_small, folder, name):
    base = os.path.join(os.path.dirname(sf_small), folder)
    assert_same_rows(getattr(file_jobs, name)(spark, base), duckdb_result(reference_sql(name), base))


def test_lines_of_split_files_are_numbered_through(spark, scratch_dir):
    expected = [f"{'x' * (n % 40)} {n}" for n in range(5000)]
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch_dir, name), "w", newline="") as fh:
            fh.write("".join(line + ("\r\n" if n % 3 else "\r" if n % 2 else "\n") for n, line in enumerate(expected)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = files.read_lines(spark, scratch_dir)
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 4
        for name in ("a.txt", "b.txt"):
            rows = lines.where(lines.file_path.endswith(name)).orderBy("line_no").collect()
            assert [r.line_no for r in rows] == list(range(1, 5001)) and [r.value for r in rows] == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feature_csv_keeps_odd_values_apart(spark, scratch_dir):
    # Made-up values that CSV readers tend to change.
    texts = [None, "", " ", "NaN", "null", '""', '"', "a,b", ' "q" ', "back\\slash", "\\", '\\"', "two\nlines", "re\rturn", "both\r\n", "#x", "\n", "activity", "\\N"]
    numbers = [None, float("nan"), float("inf"), float("-inf"), -0.0, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    rows = [(n, *[numbers[(n + k) % len(numbers)] for k in range(6)], None if n % 5 == 0 else n, text, texts[n - 1], text)
            for n, text in enumerate(texts)]
    rows += [rows[3], (None,) * 11]
    table = spark.createDataFrame(rows, MOTION_FEATURES)
    files.write_feature_csv(table, scratch_dir + "/csv", rows_per_file=4)
    back = files.read_feature_csv(spark, scratch_dir + "/csv", MOTION_FEATURES)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
