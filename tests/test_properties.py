"""Properties that must hold whatever the data layout: repartitioning changes nothing, bins
cover every value, the split is disjoint and complete."""

from __future__ import annotations

from pyspark.sql import functions as F

from skylark.operators import ml, profiling, telemetry, text
from skylark.sources.tables import read_table


def _same(a, b) -> bool:
    """Same multiset of rows (collected: both plans share their source, small inputs)."""
    def key(row):
        return tuple((v is None, str(v)) for v in row)
    return sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_tfidf_survives_repartitioning(spark, sf_tiny):
    feed = read_table(spark, sf_tiny, "text_feed")
    base = text.tfidf(feed).select("doc_id", "token", F.round("tfidf", 12).alias("w"))
    shuffled = text.tfidf(feed.repartition(7, "value")).select("doc_id", "token", F.round("tfidf", 12).alias("w"))
    assert _same(base, shuffled)


def test_game_numbering_survives_repartitioning(spark, sf_tiny):
    events = read_table(spark, sf_tiny, "game_events")
    a = telemetry.games(telemetry.assign_games(events))
    b = telemetry.games(telemetry.assign_games(events.repartition(5, "kind"), seq_bucket=1 << 28))
    assert _same(a, b)


def test_histogram_counts_cover_every_present_value(spark, sf_small):
    df = read_table(spark, sf_small, "motion_features")
    hist = profiling.histogram(df, "activity", profiling.SD_FEATURES)
    sums = {(r.activity, r.feature): r.n for r in hist.groupBy("activity", "feature").agg(F.sum("n").alias("n")).collect()}
    long = profiling.long_features(df.where("activity IS NOT NULL"), profiling.SD_FEATURES, ["activity"])
    present = {(r.activity, r.feature): r.n for r in long.groupBy("activity", "feature")
               .agg(F.count("value").alias("n")).collect()}
    assert sums == present


def test_split_is_disjoint_and_complete(spark, sf_small):
    df = read_table(spark, sf_small, "motion_features")
    split = ml.with_split(df)
    per_window = split.groupBy("window_id").agg(F.count_distinct("split").alias("sides"))
    assert per_window.where("sides != 1").count() == 0
    assert split.count() == df.count()
