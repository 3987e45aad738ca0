from __future__ import annotations

import pytest

from skylark.plans import maintenance
from skylark.plans._sql import reference_sql
from skylark.sources import score_table
from skylark.sources.landing import merge_increment, read_landed
from skylark.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, duckdb_result

JOBS = ["land_text_feed", "land_game_events", "archive_raw_sensor_messages", "replay_text_feed",
        "record_final_scores", "reset_score_table"]


@pytest.mark.parametrize("name", JOBS)
def test_maintenance_jobs_match_reference_sql(spark, sf_small, name):
    assert_same_rows(getattr(maintenance, name)(spark, sf_small), duckdb_result(reference_sql(name), sf_small))


def test_overlapping_increments_land_once(spark, sf_small, scratch_dir):
    feed = spark.read.schema(SCHEMAS["text_feed"]).parquet(f"{sf_small}/text_feed.parquet")
    first, second = feed.where("offset < 3000"), feed.where("offset >= 2000")
    path = scratch_dir + "/landed"
    spark.sparkContext.setCheckpointDir(scratch_dir + "/ck")
    merge_increment(spark, first, path, "offset", SCHEMAS["text_feed"], width=512)
    merge_increment(spark, second, path, "offset", SCHEMAS["text_feed"], width=512)
    assert merge_increment(spark, feed, path, "offset", SCHEMAS["text_feed"], width=512) == 0
    landed = read_landed(spark, path, SCHEMAS["text_feed"])
    assert landed.count() == feed.select("offset").distinct().count()


def test_score_table_keyed_append(spark):
    table = score_table.job_database(spark, spark.conf.get("spark.sql.warehouse.dir") + "/t_scores",
                                     "skylark_test_scores") + ".history"
    score_table.reset_score_table(spark, table)
    rows = spark.createDataFrame([(1, "ana", 9, None), (1, "ana", 12, None), (2, "bob", 3, None)],
                                 "time_stamp long, name string, score long, date date")
    assert score_table.append_new_scores(spark, table, rows) == 2
    assert score_table.append_new_scores(spark, table, rows) == 0
    got = sorted((r.time_stamp, r.name, r.score) for r in score_table.scan_scores(spark, table).collect())
    assert got == [(1, "ana", 12), (2, "bob", 3)]
    score_table.reset_score_table(spark, table)
    assert score_table.scan_scores(spark, table).count() == 0


def test_compacted_versions_equal_the_full_log(spark, scratch_dir):

    from skylark.sources.sinks import compact_versions, latest_per_key, overwrite_partitions, read_compacted
    log_path, snaps = scratch_dir + "/log", scratch_dir + "/snapshots"
    rows = [(k % 7, b * 10 + k, b) for b in range(4) for k in range(0, 20, b + 1)]
    for b in range(4):
        part = spark.createDataFrame([r for r in rows if r[2] == b], "key long, value long, batch_id long")
        overwrite_partitions(part, log_path, ["batch_id"])
        if b == 1:
            assert compact_versions(spark.read.parquet(log_path), ["key"], snaps) == 1
    expected = latest_per_key(spark.read.parquet(log_path), ["key"]).orderBy("key").collect()
    got = read_compacted(spark, log_path, ["key"], snaps).orderBy("key").collect()
    assert [(r.key, r.value) for r in got] == [(r.key, r.value) for r in expected]
