"""Jobs segmenting finished games into player personas."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import clustering as ops
from skylark.operators import telemetry
from skylark.operators.retention import persona_shares
from skylark.session import cut_lineage, job_dir
from skylark.sources.tables import read_table


def clusterable_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the finished games, saved once: fitting reads them many times."""
    events = cut_lineage(telemetry.assign_games(read_table(spark, base_dir, "game_events")))
    return cut_lineage(ops.clusterable(telemetry.session_features(events)))


def _fit(spark: SparkSession, base_dir: str, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    rows = clusterable_games(spark, base_dir)
    return ops.fit_segmentation(rows, seed=seed), rows


def scale_session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six clustering features standardised with the population SD."""
    return ops.scaled(clusterable_games(spark, base_dir))


def session_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """First two principal components of the standardised features."""
    rows = clusterable_games(spark, base_dir)
    return ops.components(ops.fit_components(rows), rows)


def cluster_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means clusters on the two components, with each cluster's centre."""
    model, rows = _fit(spark, base_dir)
    return ops.clusters(model, rows)


def _personas(spark: SparkSession, base_dir: str) -> DataFrame:
    model, rows = _fit(spark, base_dir)
    path = job_dir(spark, "assign_personas") + "/model"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)  # loaded once, then used for every game
    return ops.assign_personas(loaded, rows)


def assign_personas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Casual / hardcore killer / achiever for every clustered game."""
    return _personas(spark, base_dir)


def player_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, finished games in each persona."""
    return _personas(spark, base_dir).groupBy("player", "persona").agg(F.count(F.lit(1)).alias("n_games"))


def persona_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each persona among a player's games per week."""
    events = cut_lineage(telemetry.assign_games(read_table(spark, base_dir, "game_events")))
    return persona_shares(_personas(spark, base_dir), telemetry.games(events).where("finished"))
