"""Player segmentation: standardised game features, two principal components,
k-means clusters and persona names, saved together as one pipeline.

Scaling constants (mean and population SD per feature) are a one-row aggregate;
they are baked into a SQL stage so the saved pipeline reproduces them exactly.
PCA and k-means are Spark ML estimators, which aggregate over partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import cut_lineage

CLUSTER_FEATURES = ["avg_x", "avg_y", "coins", "kills", "avg_shots", "misses"]
PERSONAS = ["casual killer", "hardcore killer", "casual achiever", "hardcore achiever"]
KEYS = ["player", "game_no"]


def clusterable(features: DataFrame) -> DataFrame:
    """Finished games with tick averages (games without ticks cannot be placed)."""
    return features.where(F.col("avg_x").isNotNull() & F.col("avg_y").isNotNull() & F.col("avg_shots").isNotNull())


def _literal(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{float(value)!r}' AS DOUBLE)"


def scaling_stage(rows: DataFrame, cols: list[str] = CLUSTER_FEATURES) -> SQLTransformer:
    """A SQL stage computing ``(v - mean) / population SD`` per column (0 when the SD is 0)."""
    stats = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    exprs = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        exprs.append(f"CASE WHEN {_literal(sd)} = 0 THEN 0.0 "
                     f"ELSE (CAST({c} AS DOUBLE) - {_literal(mean)}) / {_literal(sd)} END AS scaled_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_components(rows: DataFrame, components: int = 2, cols: list[str] = CLUSTER_FEATURES) -> PipelineModel:
    """Scaling and PCA fitted on ``rows``."""
    return Pipeline(stages=[scaling_stage(rows, cols),
                            VectorAssembler(inputCols=[f"scaled_{c}" for c in cols], outputCol="scaled"),
                            PCA(k=components, inputCol="scaled", outputCol="pcs")]).fit(rows)


def fit_segmentation(rows: DataFrame, k: int = 4, components: int = 2, seed: int = 42, starts: int = 10,
                     cols: list[str] = CLUSTER_FEATURES) -> PipelineModel:
    """Scaling, PCA and k-means fitted on ``rows``, as one pipeline.

    K-means may end in a poor local optimum, so the best of several seeded ``starts`` is taken. Each
    runs until its centres stand still, so that every game ends in the cluster with the nearest centre.
    """
    placing = fit_components(rows, components, cols)
    placed = cut_lineage(placing.transform(rows).select("pcs"))
    fits = [KMeans(k=k, seed=seed + start, featuresCol="pcs", predictionCol="cluster", maxIter=200, tol=1e-12).fit(placed)
            for start in range(starts)]
    return PipelineModel(stages=[*placing.stages, min(fits, key=lambda fit: fit.summary.trainingCost)])


def scaled(rows: DataFrame, cols: list[str] = CLUSTER_FEATURES) -> DataFrame:
    out = scaling_stage(rows, cols).transform(rows)
    return out.select(*KEYS, *[F.col(f"scaled_{c}").alias(c) for c in cols])


def components(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    arr = vector_to_array("pcs")
    return out.select(*KEYS, arr[0].alias("pc1"), arr[1].alias("pc2"))


def clusters(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Each game's cluster, its components and its cluster's centre (mean of the members)."""
    out = model.transform(rows)
    arr = vector_to_array("pcs")
    placed = out.select(*KEYS, arr[0].alias("pc1"), arr[1].alias("pc2"), F.col("cluster").cast("int"))
    centres = placed.groupBy("cluster").agg(F.avg("pc1").alias("centre_1"), F.avg("pc2").alias("centre_2"))
    # At most k rows, so the broadcast is bounded by the number of clusters.
    return placed.join(F.broadcast(centres), "cluster").select(*KEYS, "pc1", "pc2", "cluster", "centre_1", "centre_2")


def persona_names(placed: DataFrame) -> DataFrame:
    """``cluster, persona``: the two clusters with most mean kills are killers, the rest
    achievers; within each pair the higher mean (kills + coins) is hardcore; ties by cluster id."""
    stats = placed.groupBy("cluster").agg(F.avg("kills").alias("mk"), F.avg(F.col("kills") + F.col("coins")).alias("mkc"))
    by_kills = Window.orderBy(F.desc("mk"), F.asc("cluster"))
    roles = stats.withColumn("role", F.when(F.row_number().over(by_kills) <= 2, F.lit("killer"))
                             .otherwise(F.lit("achiever")))
    by_total = Window.partitionBy("role").orderBy(F.desc("mkc"), F.asc("cluster"))
    return roles.select("cluster", F.concat(
        F.when(F.row_number().over(by_total) == 1, F.lit("hardcore ")).otherwise(F.lit("casual ")),
        F.col("role")).alias("persona"))


def assign_personas(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``player, game_no, cluster, persona`` for every game in ``rows``."""
    placed = model.transform(rows).select(*KEYS, F.col("cluster").cast("int"), "kills", "coins")
    names = persona_names(placed)
    # At most k rows: a bounded broadcast.
    return placed.join(F.broadcast(names), "cluster").select(*KEYS, "cluster", "persona")
