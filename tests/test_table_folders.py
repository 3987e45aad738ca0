"""Streaming jobs over tables that are stored as folders of part files."""
from __future__ import annotations

import pytest

from skylark.operators import sensors
from skylark.plans import activity, maintenance
from skylark.plans._sql import reference_sql
from skylark.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_result

SAME_AS_SQL = [
    maintenance.land_text_feed,
    maintenance.land_game_events,
]


@pytest.fixture(scope="module")
def folders(spark, sf_tiny, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("folders"))
    for name in ("text_feed", "sensor_feed", "game_events", "score_feed", "motion_features"):
        read_table(spark, sf_tiny, name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", SAME_AS_SQL, ids=lambda job: job.__name__)
def test_streams_read_every_part_file(spark, sf_tiny, folders, job):
    assert_same_rows(job(spark, folders), duckdb_result(reference_sql(job.__name__), sf_tiny))


@pytest.mark.parametrize("job", [activity.arrival_window_activity, activity.live_model_comparison], ids=lambda job: job.__name__)
def test_every_good_message_of_a_folder_counts(spark, sf_tiny, folders, job):
    good = sensors.parsed_messages(read_table(spark, sf_tiny, "sensor_feed")).where("reason IS NULL").count()
    assert good and job(spark, folders).agg({"n": "sum"}).first()[0] == good
