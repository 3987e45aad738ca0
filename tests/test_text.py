from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skylark.functions.text import tokens
from skylark.operators import heavy, history
from skylark.operators import text as ops
from skylark.operators import search as search_ops
from skylark.operators.search import search
from skylark.plans import text as plans
from skylark.plans._sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result

TEXT_JOBS = ["number_documents", "assemble_documents", "tokenize_documents", "term_frequency",
             "term_stats", "tfidf_snapshot", "tfidf_corpus_idf", "corpus_size",
             "top_terms_per_document", "approx_heavy_tokens", "tfidf_history"]


def test_tokens_split_on_all_unicode_white_space(spark):
    text = "a　b c\x1fd e\tf  g​h"
    got = spark.range(1).select(tokens(F.lit(text)).alias("t")).first()["t"]
    assert got == text.split()


def _feed(spark, batches):
    rows = []
    offset = 0
    for second, lines in enumerate(batches):
        for line in lines:
            rows.append((offset, f"2024-03-01 00:00:{second:02d}.{offset:03d}", line))
            offset += 1
    return (spark.createDataFrame(rows, "offset long, ts string, value string")
            .select("offset", F.to_timestamp("ts").alias("arrival_ts"), "value"))


def test_worked_example_last_seen_and_corpus_idf(spark):
    # Five one-second batches; the second one is idle and the fourth only blank.
    feed = _feed(spark, [["a b a"], [], ["b", "c"], ["\n"], ["a c c d"]])
    last = {(r.doc_id, r.token): r for r in ops.tfidf(feed, "last_seen").collect()}
    corpus = {(r.doc_id, r.token): r for r in ops.tfidf(feed, "corpus").collect()}
    expected = {(1, "a"): (0.666667, 0.200687, 0.200687), (1, "b"): (0.333333, 0.0, 0.100343),
                (2, "b"): (0.5, 0.0, 0.150515), (2, "c"): (0.5, 0.150515, 0.150515),
                (4, "a"): (0.25, 0.075257, 0.075257), (4, "c"): (0.5, 0.150515, 0.150515),
                (4, "d"): (0.25, 0.150515, 0.150515)}
    assert set(last) == set(expected) == set(corpus)
    for key, (tf, w_last, w_corpus) in expected.items():
        assert last[key].tf == pytest.approx(tf, abs=1e-6)
        assert last[key].tfidf == pytest.approx(w_last, abs=1e-6)
        assert corpus[key].tfidf == pytest.approx(w_corpus, abs=1e-6)


def test_duplicate_offsets_count_once_and_tf_sums_to_one(spark):
    feed = _feed(spark, [["The the the,", "x"], ["y"]])
    doubled = feed.unionByName(feed)
    tf = ops.term_frequency(ops.token_counts(ops.distinct_messages(doubled),
                                             ops.document_ids(ops.distinct_messages(doubled))))
    sums = {r.doc_id: r.s for r in tf.groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()}
    assert sums == {1: pytest.approx(1.0), 2: pytest.approx(1.0)}
    assert tf.where("doc_id = 1").count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_matches_reference_sql(spark, sf_small, folder):
    base = os.path.join(os.path.dirname(sf_small), folder)
    assert_same_rows(plans.search_documents(spark, base), duckdb_result(reference_sql("search_documents"), base))


def test_search_of_odd_texts(spark):
    docs = [(1, "red fox"), (2, "red  fox"), (3, "blue fox"), (4, None), (5, ""), (6, "fox")]
    asked = [(1, "fox red"), (2, "green"), (3, None), (4, " "), (5, "blue green")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string"), k=2)
    rows = sorted((r.item_id, r["rank"], r.doc_id) for r in found.collect())
    assert rows == [(1, 1, 1), (1, 2, 2), (5, 1, 3)]


def test_tokens_are_counted_within_their_row(spark):
    texts = spark.createDataFrame([(1, "b a b"), (2, " "), (3, None), (4, "a"), (None, "a c")], "doc_id long, text string")
    counted = search_ops.token_occurrences(texts, "doc_id")
    assert {tuple(r) for r in counted.collect()} == {(1, "a", 1), (1, "b", 2), (4, "a", 1), (None, "a", 1), (None, "c", 1)}
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_texts_with_the_same_id_are_one_document(spark):
    docs = [(1, "red fox"), (1, "red hen"), (2, "red fox"), (3, "cow"), (None, "red ant"), (None, "fox ant")]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    counts = Counter((doc, token) for doc, text in docs for token in text.split())
    assert sorted(map(str, search_ops.token_occurrences(documents, "doc_id").collect())) == sorted(
        f"Row(doc_id={doc}, token={token!r}, n={n})" for (doc, token), n in counts.items())
    idf = {t: math.log10(6 / sum(token == t for _, token in counts)) for _, t in counts}
    length = lambda doc: math.sqrt(sum((n * idf[t]) ** 2 for (d, t), n in counts.items() if d == doc))
    found = search(documents, spark.createDataFrame([(7, "hen")], "item_id long, text string")).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, 1)] and found[0].score == pytest.approx(idf["hen"] / length(1))


def _written(spark, texts):
    """One document per text, a minute apart."""
    return spark.createDataFrame([(n, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=n), t) for n, t in enumerate(texts)],
                                 "offset long, arrival_ts timestamp, value string")


def test_history_holds_every_earlier_table(spark, scratch_dir, monkeypatch):
    draw = random.Random(6)
    texts = ["a b a", "b c", " ", "a c c d"] + [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 6))) or " " for _ in range(16)]
    weights = history.running_weights(ops.term_frequency(ops.postings(_written(spark, texts))), docs_per_range=3)
    history.write_history(weights, scratch_dir + "/history")
    first = {(r.doc_id, r.token): round(r.idf, 5) for r in history.read_history(spark, scratch_dir + "/history").where("doc_id <= 4").collect()}
    assert first == {(1, "a"): 0, (1, "b"): 0, (2, "b"): 0, (2, "c"): 0.30103, (4, "a"): 0.30103, (4, "c"): 0.30103, (4, "d"): 0.60206}
    columns = lambda df: sorted((r.doc_id, r.token, round(r.tf, 9), round(r.idf, 9), round(r.tfidf, 9)) for r in df.collect())
    for n in (1, 3, 4, 11, 20):
        assert columns(history.table_after(spark, scratch_dir + "/history", n, docs_per_range=3)) == columns(ops.tfidf(_written(spark, texts[:n])))


def test_heavy_tokens_stay_within_their_error_in_a_small_sketch(spark, monkeypatch):
    """Far more different tokens than the sketch may hold: 20 common ones among 60,000 that occur once."""
    monkeypatch.setattr(heavy, "LEAST_TRACKED", 64)
    draw = random.Random(1)
    texts = [" ".join([f"w{i}" for i in range(20) if draw.random() < (i + 1) / 40] * 2 + [f"once{n}_{i}" for i in range(30)]) for n in range(2000)]
    df = Counter(token for text in texts for token in set(text.split()))
    assert heavy.tracked_items(35, 0.1) < len(df) / 10
    found = {r.token: r.est_df for r in heavy.heavy_tokens(ops.distinct_messages(_written(spark, texts)), 0.1).collect()}
    assert {t for t, n in df.items() if n >= 200} <= set(found) <= {t for t, n in df.items() if n >= 100}
    assert all(abs(n - df[t]) <= 0.25 * 0.1 * 2000 for t, n in found.items())
    with pytest.raises(ValueError):
        heavy.tracked_items(10_000_000, 0.01)


def test_search_in_parts_keeps_the_best_of_each(monkeypatch):
    monkeypatch.setattr(search_ops, "DOCUMENTS_AT_ONCE", 2)
    monkeypatch.setattr(search_ops, "PASSAGES_AT_ONCE", 1)
    asked = pd.DataFrame({"item_id": [1, 1, 2], "term": [5, 7, 9], "weight": [0.6, 0.8, 1.0]})
    documents = pd.DataFrame({"doc_id": [4, 3, 2, 1], "terms": [[7], [5, 8], [7], [9]], "weights": [[1.0], [1.0, 0.0], [1.0], [0.5]]})
    found = pd.concat(search_ops.score_against(asked, 1)(iter([documents])))
    assert sorted(found.itertuples(index=False, name=None)) == [(1, 2, 0.8), (1, 4, 0.8), (2, 1, 0.5)]
