"""The ordered message log: numbering, appends, and a stream whose checkpoint holds positions."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from skylark.sources import message_log
from skylark.streaming.replay import AT_ONCE

MESSAGES = "offset long, arrival_ts timestamp, value string"
START = dt.datetime(2024, 3, 1)


def messages(spark, offsets):
    return spark.createDataFrame([(o, START + dt.timedelta(microseconds=o), None if o % 10 == 9 else f" line {o}\r\n") for o in offsets], MESSAGES)


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(message_log, "SEGMENT", 16)


def deliver(spark, folder: str, per_batch: int) -> list[tuple[int, list]]:
    """Run a query over the log until its end; the micro-batches it got, with their messages."""
    got = []
    query = message_log.stream(spark, folder + "/log", per_batch).writeStream \
        .foreachBatch(lambda rows, number: got.append((number, sorted(tuple(r) for r in rows.collect())))) \
        .option("checkpointLocation", folder + "/checkpoint").trigger(processingTime=AT_ONCE).start()
    message_log.run_to_end(query)
    return got


def test_log_numbers_messages_by_offset_once(spark, scratch_dir, small_segments):
    offsets = [7 * n for n in range(100)]
    assert message_log.append(spark, messages(spark, offsets[:40] + offsets[5:20]).repartition(3), scratch_dir + "/log", keep_null=True) == 40
    # An append that overlaps the log adds only what comes after it; repeating it adds nothing.
    for _ in range(2):
        assert message_log.append(spark, messages(spark, offsets[30:]), scratch_dir + "/log", keep_null=True) == 100
    rows = message_log.read(spark, scratch_dir + "/log").orderBy("position").collect()
    assert [(r.position, r.offset) for r in rows] == list(enumerate(offsets))
    assert all(r.value == (None if r.offset % 10 == 9 else f" line {r.offset}\r\n") for r in rows)


def test_stream_resumes_at_its_position(spark, scratch_dir):
    message_log.append(spark, messages(spark, range(0, 130)), scratch_dir + "/log", keep_null=True)
    first = deliver(spark, scratch_dir, 50)
    assert [(n, len(rows)) for n, rows in first] == [(0, 50), (1, 50), (2, 30)]
    offsets = sorted(glob.glob(scratch_dir + "/checkpoint/offsets/*"), key=lambda f: int(os.path.basename(f)))
    assert json.loads(open(offsets[-1]).read().splitlines()[-1]) == {"position": 130}
    assert deliver(spark, scratch_dir, 50) == []
    message_log.append(spark, messages(spark, range(130, 200)), scratch_dir + "/log", keep_null=True)
    later = deliver(spark, scratch_dir, 50)
    assert [(n, len(rows)) for n, rows in later] == [(3, 50), (4, 20)]
    delivered = [row for _, rows in first + later for row in rows]
    assert delivered == sorted(tuple(r) for r in message_log.read(spark, scratch_dir + "/log").collect())
    assert [offset for _, offset, _, _ in delivered] == list(range(200))


def test_reader_cuts_runs_at_segments_and_appends(spark, scratch_dir, small_segments):
    message_log.append(spark, messages(spark, range(0, 40)), scratch_dir + "/log", keep_null=True)
    message_log.append(spark, messages(spark, range(40, 50)), scratch_dir + "/log", keep_null=True)
    reader = message_log.LogReader(scratch_dir + "/log", 1000)
    runs = reader.partitions({"position": 10}, {"position": 45})
    assert [(r.first, r.end) for r in runs] == [(10, 16), (16, 32), (32, 40), (40, 45)]
    assert [p for r in runs for batch in reader.read(r) for p in batch["position"].to_pylist()] == list(range(10, 45))
    assert reader.partitions({"position": 45}, {"position": 45}) == []


def test_unfinished_append_is_not_read_and_is_written_again(spark, scratch_dir):
    log = scratch_dir + "/log"
    message_log.append(spark, messages(spark, range(0, 20)), log, keep_null=True)
    message_log.read(spark, log).withColumn("segment", F.lit(0)).write.partitionBy("segment").parquet(log + "/run=20-30")
    os.remove(log + "/run=20-30/_SUCCESS")
    assert message_log.appends(log) == [(0, 20)] and message_log.read(spark, log).count() == 20
    assert message_log.append(spark, messages(spark, range(20, 30)), log, keep_null=True) == 30
    assert message_log.read(spark, log).count() == 30


def test_empty_log(spark, scratch_dir):
    assert message_log.append(spark, messages(spark, [1]).limit(0), scratch_dir + "/log") == 0
    assert message_log.read(spark, scratch_dir + "/log").count() == 0
    assert [row for _, rows in deliver(spark, scratch_dir, 10) for row in rows] == []


def test_an_append_reads_its_messages_twice(spark, scratch_dir):
    """Once to number them and once to write them, however they are put together."""
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(n * 3, None, f"text {n}") for n in range(40)] + [(6, None, "text 2"), (None, None, "no offset"), (7, None, None)], 2)
    messages = spark.createDataFrame(rows.map(lambda r: (read.add(1), r)[1]), "offset long, arrival_ts timestamp, value string")
    assert message_log.append(spark, messages.groupBy("offset").agg(F.first("arrival_ts").alias("arrival_ts"), F.first("value").alias("value")), scratch_dir) == 40
    assert read.value == 2 * 43
    assert [(r.position, r.value) for r in message_log.read(spark, scratch_dir).orderBy("position").collect()] == [(n, f"text {n}") for n in range(40)]
