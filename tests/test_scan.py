from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skylark.operators.scan import dense_numbering, running_total, top_k, with_previous


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    data = []
    for i in range(600):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        data.append((key, i, rng.randint(-5, 9), rng.choice(["x", "y"])))
    return spark.createDataFrame(data, "k string, seq long, v long, tag string")


@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
def test_running_total_and_previous_match_brute_force(spark, rows, width):
    df = rows.withColumn("b", F.floor(F.col("seq") / width))
    got = with_previous(running_total(df, ["k"], ["seq"], "b", F.col("v"), "s"), ["k"], ["seq"], "b", ["tag"])
    got = running_total(got, ["k"], ["seq"], "b", F.col("v"), "m", how="max").toPandas()
    pdf = rows.toPandas().sort_values("seq")
    pdf["key"] = pdf.k.fillna("<null>")
    pdf["s"] = pdf.groupby("key").v.cumsum()
    pdf["m"] = pdf.groupby("key").v.cummax()
    pdf["prev_tag"] = pdf.groupby("key").tag.shift(1)
    merged = pdf.merge(got, on="seq", suffixes=("", "_got"))
    assert len(merged) == len(pdf)
    assert (merged.s == merged.s_got).all() and (merged.m == merged.m_got).all()
    assert (merged.prev_tag.fillna("-") == merged.prev_tag_got.fillna("-")).all()
    assert (merged.prev_exists == merged.prev_tag.notna()).all()


def test_dense_numbering_and_top_k(spark, rows):
    ids = dense_numbering(rows, "seq", F.floor(F.col("seq") / 64), "n").toPandas().sort_values("seq")
    assert list(ids.n) == list(range(1, 601))
    top = top_k(rows, ["k"], [F.desc("v"), F.asc("seq")], 3, n_salts=4).toPandas()
    pdf = rows.toPandas()
    pdf["key"] = pdf.k.fillna("<null>")
    expected = pdf.sort_values(["v", "seq"], ascending=[False, True]).groupby("key").head(3)
    assert sorted(top.seq) == sorted(expected.seq)
    assert set(top["rank"]) == {1, 2, 3}

