from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from skylark.operators import ml
from skylark.plans import models, segments
from skylark.plans._sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name,module", [("train_test_split", models), ("undersample_walk", models),
                                         ("scale_session_features", segments)])
def test_jobs_match_reference_sql(spark, sf_small, name, module):
    assert_same_rows(getattr(module, name)(spark, sf_small), duckdb_result(reference_sql(name), sf_small))


def test_split_share_and_sampling_rate_on_many_keys(spark):
    ids = spark.range(20000).withColumnRenamed("id", "window_id")
    share = ml.with_split(ids).where("split = 'train'").count() / 20000
    assert abs(share - 0.7) <= 0.02
    walk = ids.withColumn("activity", F.when(F.col("window_id") % 2 == 0, "walk").otherwise("run"))
    kept = ml.undersample(walk, "activity", {"walk": 0.4})
    assert kept.where("activity = 'run'").count() == 10000
    assert abs(kept.where("activity = 'walk'").count() - 4000) <= 0.05 * 4000


@pytest.mark.parametrize("kind", ["train_decision_tree", "train_random_forest", "train_logistic"])
def test_classifiers_reach_quality(spark, sf_small, kind):
    pred = getattr(models, kind)(spark, sf_small).toPandas()
    assert len(pred) > 0
    assert (pred.label == pred.prediction).mean() >= 0.9
    if kind == "train_logistic":
        assert set(pred.prediction) <= {1.0, 2.0, 3.0}


def test_saved_model_reload_gives_identical_predictions(spark, sf_small, scratch_dir):
    rows = ml.with_split(ml.usable_rows(spark.read.parquet(f"{sf_small}/motion_features.parquet")))
    model = ml.fit_classifier(rows.where("split = 'train'"), "random_forest")
    first = ml.predictions(model, rows, "random_forest").orderBy("window_id").collect()
    ml.save_model(model, scratch_dir + "/m")
    again = ml.predictions(PipelineModel.load(scratch_dir + "/m"), rows, "random_forest").orderBy("window_id").collect()
    assert first == again


def test_train_and_evaluate_quality(spark, sf_small):
    table = models.train_and_evaluate(spark, sf_small).toPandas()
    assert set(table.model) == {"decision_tree", "random_forest", "logistic_regression"}
    assert (table.accuracy >= 0.9).all()
    assert (table[table.activity == "stand"].f1 >= 0.9).all()


def test_components_and_clusters_laws(spark, sf_small):
    scaled = segments.scale_session_features(spark, sf_small).toPandas()
    pcs = segments.session_components(spark, sf_small).toPandas()
    x = scaled[["avg_x", "avg_y", "coins", "kills", "avg_shots", "misses"]].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, ::-1][:, :2]
    merged = scaled.merge(pcs, on=["player", "game_no"])
    proj = merged[["avg_x", "avg_y", "coins", "kills", "avg_shots", "misses"]].to_numpy() @ top
    for i, col in enumerate(["pc1", "pc2"]):
        assert np.allclose(np.abs(proj[:, i]), np.abs(merged[col]), atol=1e-6)
    assert abs(pcs.pc1.mean()) < 1e-9 and pcs.pc1.var() >= pcs.pc2.var()
    placed = segments.cluster_sessions(spark, sf_small).toPandas()
    centres = placed.groupby("cluster")[["pc1", "pc2"]].mean()
    assert np.allclose(centres.pc1.loc[placed.cluster], placed.centre_1)
    pts = placed[["pc1", "pc2"]].to_numpy()
    c = centres.to_numpy()
    nearest = np.argmin(((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
    assert (centres.index.to_numpy()[nearest] == placed.cluster.to_numpy()).all()
    wcss = ((pts - centres.loc[placed.cluster].to_numpy()) ** 2).sum()
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="f").transform(spark.createDataFrame(placed[["pc1", "pc2"]]))
    best = min(KMeans(k=4, seed=s, featuresCol="f", maxIter=100).fit(vec).summary.trainingCost for s in range(10))
    assert wcss <= 1.01 * best


def test_personas_follow_the_naming_rule(spark, sf_small):
    personas = segments.assign_personas(spark, sf_small).toPandas()
    feats = segments.clusterable_games(spark, sf_small).toPandas()
    m = personas.merge(feats, on=["player", "game_no"])
    stats = m.groupby("cluster").agg(mk=("kills", "mean"), mkc=("kills", "mean"))
    stats["mkc"] = m.assign(kc=m.kills + m.coins).groupby("cluster").kc.mean()
    killers = stats.sort_values(["mk"], ascending=False, kind="stable").index[:2]
    for cluster, grp in m.groupby("cluster"):
        persona = grp.persona.iloc[0]
        assert (grp.persona == persona).all()
        assert persona.endswith("killer") == (cluster in set(killers))
    seg = segments.player_segmentation(spark, sf_small).toPandas()
    assert seg.n_games.sum() == len(personas)


def test_persona_shares_add_up(spark):
    import datetime as dt

    from skylark.operators.retention import persona_shares
    day = lambda n: dt.datetime(2024, 3, 4) + dt.timedelta(days=n)
    games = spark.createDataFrame([("ana", 1, day(0)), ("ana", 2, day(6)), ("ana", 3, day(7))], "player string, game_no long, end_ts timestamp")
    personas = spark.createDataFrame([("ana", 1, "casual killer"), ("ana", 2, "hardcore killer"), ("ana", 3, "casual killer")],
                                     "player string, game_no long, persona string")
    got = {(r.week_start.day, r.persona): (r.n_games, r.week_games, r.share) for r in persona_shares(personas, games).collect()}
    assert len(got) == 8 and got[4, "casual killer"] == (1, 2, 0.5) and got[11, "casual killer"] == (1, 1, 1.0)
    assert got[11, "hardcore achiever"] == (0, 1, 0.0)
