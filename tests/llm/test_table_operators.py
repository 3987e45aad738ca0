"""Mixing, search, sharding, near-duplicates and archives against brute force and their laws."""

from __future__ import annotations

import base64
import hashlib
import itertools

import numpy as np
from pyspark.sql import functions as F

from skylark.llm import mixing, near_duplicates, neighbours, sharding, warc

DOCS = "doc_id long, text string, source string, size string"


def test_mix_meets_its_targets(spark):
    rng = np.random.RandomState(1)
    rows = [(n, "w " * int(rng.randint(1, 30)), ["a", "b", "c", None][min(3, int(rng.exponential(1)))], "x") for n in range(4000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), [3, 1, 2]).toPandas()
    assert len(got) == len(rows) and (got.taken == got["size"] * got.repeats).all() and got.repeats.max() <= 2
    sums = got.groupby("source", dropna=False).agg(size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums.stated).all() and (sums.target <= 2 * sums["size"]).all()
    assert abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1e-6 and (abs(sums.taken - sums.target) <= 30).all()
    # Sources below their limit share by weight: a, b, c, NULL weigh 3, 1, 2, 3.
    level = {r.target / w for r, w in zip(sums.itertuples(), [3, 1, 2, 3]) if r.target < 2 * r.size - 1e-6}
    assert max(level) - min(level) < 1e-6
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], DOCS), [3, 1, 2]).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_mix_of_odd_tables(spark):
    rows = [(1, None, None, "x"), (1, "a b", "s", "x"), (1, "a b", "s", "x"), (None, "", "t", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    assert mixing.mix_sources(docs, [1]).count() == 4
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.RandomState(2)
    vectors = [(n, [float(x) for x in rng.randint(-3, 4, 4) / 8]) for n in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (None, [1.0] * 4), (1003, [2.0, 2.0]), vectors[7]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(0))
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5, query_block=4, vector_block=7).collect()
    whole = {i: np.floor(np.array(v) * 256) for i, v in vectors}
    expected = []
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert neighbours.nearest(table.limit(0), F.lit(True), 5).count() == 0


def test_tile_scores_are_exact_beyond_doubles():
    queries, vectors = np.array([[2.0 ** 31, 1.0]]), np.array([[2.0 ** 30, 0.0], [2.0 ** 30, 1.0]])
    row, column, score = neighbours.best_in_tile(queries, vectors, np.array([5, 6]), np.array([9]), 1)
    assert (row.tolist(), column.tolist(), [int(s) for s in score]) == ([0], [1], [2 ** 61 + 1])


def test_minimax_cuts_are_best():
    rng = np.random.RandomState(3)
    for _ in range(200):
        sizes, shards = rng.randint(1, 20, rng.randint(1, 9)), int(rng.randint(1, 5))
        ends = sharding.minimax_cuts(sizes, shards)
        largest = lambda cuts: max(sizes[a:b].sum() for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        best = min(largest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        assert len(ends) == shards and ends[-1] == len(sizes) and ends == sorted(ends) and largest(ends[:-1]) == best


def test_shards_hold_equal_texts_together(spark):
    rows = [(n, None if n % 50 == 0 else f"text {n % 300}" * (1 + n % 7), "s", "x") for n in range(3000)]
    docs = spark.createDataFrame([*rows, rows[5]], DOCS)
    got = sharding.assign_shards(docs, 24).toPandas()
    assert len(got) == 3001
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    texts = dict((r[0], r[1] or "") for r in rows)
    assert got.assign(text=got.doc_id.map(texts)).groupby("text").shard.nunique().max() == 1
    assert sharding.assign_shards(docs.limit(0), 24).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # Small blocks, so that the large group of near copies is split into tiles.
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.RandomState(4)
    texts = [None, "", " ", "too short", "too short", "too  short"]
    for group in range(12):
        base = [f"w{x}" for x in rng.randint(0, 10 ** 6, 120)]
        for _ in range(60 if group == 0 else 4):
            copy = list(base)
            for at in rng.randint(0, 120, rng.randint(0, 5)):
                copy[at] = f"x{rng.randint(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += texts[10:14]
    docs = spark.createDataFrame([(n, t, "s", "x") for n, t in enumerate(texts)], DOCS)
    got = near_duplicates.join_similar(docs).toPandas().set_index("doc_id")

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [grams(t) for t in texts]
    group, links = list(range(len(texts))), [set() for _ in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
            if texts[a] != texts[b]:
                links[a].add(texts[b])
                links[b].add(texts[a])
    assert got.class_id.sort_index().tolist() == group
    assert got.n_links.sort_index().tolist() == [len(x) for x in links]
    assert near_duplicates.join_similar(docs.limit(0)).count() == 0


def test_prefixes_are_shortened_to_the_target():
    length = near_duplicates.prefix_length(0.8)
    reached = lambda n: 1 - (1 - 0.8 ** n) ** (near_duplicates.HASHES // n)
    assert reached(length) >= near_duplicates.TARGET_RECALL > reached(length + 1)


def test_archives_give_the_pages_back(spark, scratch_dir):
    long_page = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 5000
    pages = [(1, "http://a/ b\r\n", "<p>x</p>"), (2, None, long_page), (3, "u", "<p>x</p>"), (4, "u", None), (5, "u", ""), (6, "u", "y" * 999), (7, "u", long_page)]
    table = spark.createDataFrame([*pages, pages[1]], "page_id long, url string, html string").withColumn("payload", F.lit(1))
    warc.write_archives(table, scratch_dir + "/warc", "2024-03-01T00:00:00Z", segment_bytes=1000)
    got = warc.read_archives(spark, scratch_dir + "/warc").collect()
    first, expected = {}, []
    for page, _, html in pages:
        first.setdefault(html or "", page)
    for page, _, html in [*pages, pages[1]]:
        raw, response = (html or "").encode(), first[html or ""] == page
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected.append((page, "response" if response else "revisit", None if response else first[html or ""], digest, len(raw), raw if response else None, True))
    key = lambda r: (r[0], r[1])
    assert sorted([(*r[:5], None if r.payload is None else bytes(r.payload), r.intact) for r in got], key=key) == sorted(expected, key=key)


def test_long_pages_are_segmented_by_default():
    records = warc.page_records(1, "u", b"z" * 20_000, 1, "2024-03-01T00:00:00Z")
    kinds = [next(warc.read_records(r))[0]["warc-type"] for r in records]
    assert kinds == ["response", "continuation", "continuation"]


def test_a_missing_segment_is_reported():
    records = warc.page_records(1, "u", b"z" * 5000, 1, "2024-03-01T00:00:00Z", segment_bytes=1000)
    parsed = [next(warc.read_records(r)) for r in records]
    segments = [{"segment": int(h["warc-segment-number"]), "block": b} for h, b in parsed]
    total = int(parsed[-1][0]["warc-segment-total-length"])
    name = parsed[0][0]["warc-record-id"]
    assert warc._page(name, None, None, total, segments[::-1])[5:] == (b"z" * 5000, True)
    assert warc._page(name, None, None, total, segments[:2] + segments[3:])[6] is False
