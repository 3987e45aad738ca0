"""Jobs over the score channel and the all-time score history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import scores as ops
from skylark.sources.tables import read_table


def parse_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score-channel messages parsed into name and score; bad ones flagged."""
    return ops.parse_score_messages(read_table(spark, base_dir, "score_feed")).drop("reason")


def _good(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.parse_score_messages(read_table(spark, base_dir, "score_feed")).where(F.col("ok"))


def latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name's most recent score."""
    return ops.latest_scores(_good(spark, base_dir))


def approx_daily_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct names sending good scores per UTC day."""
    return ops.daily_distinct_names(_good(spark, base_dir))


def top_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best five recorded games."""
    return ops.top_scores(read_table(spark, base_dir, "score_history"))


def top_scores_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name's five best recorded games."""
    return ops.top_scores_by_name(read_table(spark, base_dir, "score_history"))


def daily_top_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three games of each day."""
    return ops.daily_top_scores(read_table(spark, base_dir, "score_history"))


def latest_max_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest record holding the all-time maximum."""
    return ops.latest_max_score(read_table(spark, base_dir, "score_history"))


def score_history_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: recorded games, best, mean and latest final score, first and last record time."""
    return ops.player_rollup(read_table(spark, base_dir, "score_history"))
