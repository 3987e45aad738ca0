"""Personal data, source divergence and hard negatives against plain versions over small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylark.llm import cover_tree, divergence, hard_negatives, jobs, personal_data

# ---------------------------------------------------------------- personal data

DIGITS = lambda text: re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PLAIN_KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(DIGITS(m)) <= 19 and luhn(DIGITS(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(DIGITS(m)) <= 15)]


def plain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, pattern, holds in PLAIN_KINDS for m in re.finditer(pattern, text or "") if holds(m[0])]


def contact_spans(row) -> list[tuple]:
    return [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in jobs.CONTACT_KINDS]


def test_contact_data_equals_a_plain_search(spark):
    # Made-up numbers and addresses, then random strings of the characters that matter.
    texts = [None, "", "a@b.c_d@e.f x", "1.2.3.4.5.6.7.8 0001.2.3.004 256.1.1.1", "é\x01a@b.co 🙂 +1 234 567 89 ((",
             "4111 1111 1111 1111 4111-1111-1111-1111", "4111111111111111", "4111111111111111", "a\nb@c.d\r\n+49 30 12345678", "1 2 ١@b.c"]
    draw = random.Random(5)
    texts += ["".join(draw.choice("a.@-1+ (5_9é,4\n") for _ in range(draw.randint(1, 60))) for _ in range(3000)]
    rows = personal_data.find_personal_data(spark.createDataFrame([(t, "kept") for t in texts], "text string, other string")).collect()
    assert [r for r in rows if contact_spans(r) != plain_spans(r.text)] == []
    assert len(rows) == len(texts) and {r.other for r in rows} == {"kept"}


def test_checksums_and_context_decide(spark):
    # Made up: published sample IBANs, one of them with a wrong check digit.
    texts = ["DE89 3704 0044 0532 0130 00 AND", "my bank: GB82WEST12345698765432", "GB83WEST12345698765432", "ssn 123-45-6789", "part no. 123-45-6789"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "i int, text string, personal_data string"))
    spans = [[(s.kind, s.start, s.end, s.score) for s in r.personal_data if s.kind in ("iban", "social_security")] for r in found.orderBy("i").collect()]
    assert spans == [[("iban", 0, 27, 0.7)], [("iban", 9, 31, 1.0)], [], [("social_security", 4, 15, 0.6)], []]


@pytest.mark.parametrize("text", ["1" * 500_000, "a" * 500_000, "a@" + "b." * 200_000, "a@" * 200_000, "+1 " * 100_000])
def test_long_texts_take_linear_time(spark, text):
    started = time.monotonic()
    personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert time.monotonic() - started < 20


def test_many_spans_in_one_text(spark):
    row = personal_data.find_personal_data(spark.createDataFrame([("é a@b.co" * 5000,)], "text string")).first()
    assert contact_spans(row) == plain_spans(row.text)


def test_personal_data_of_an_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ---------------------------------------------------------------- source divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows: list[tuple]) -> dict:
    """``(lang, source, part, item) -> (value, rank)`` worked out with whole numbers of any length."""
    count, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(SMALL) for t in TERM.findall(text or "")]
        count[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = {}
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = [s for group, s in count if group == lang]
        words = {s: sum(count[lang, s][t] for t in kept) for s in sources}
        share = {s: {t: 1 + 10 ** 9 * (count[lang, s][t] + 1) // (words[s] + len(kept)) for t in kept} for s in sources}
        usual = {t: 1 + 10 ** 9 * (sum(count[lang, s][t] for s in sources) + 1) // (sum(words.values()) + len(kept)) for t in kept}
        far = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(sum(far(share[s][t], share[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(far(share[s][t], usual[t]), t) for t in kept if count[lang, s][t] and share[s][t] > usual[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, 200)):
                for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most], 1):
                    found[lang, s, part, item] = value, rank
    return found


def audited(docs) -> dict:
    rows = divergence.audit_sources(docs).collect()
    found = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "ROWS_PER_TILE", 50)
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", 40)
    monkeypatch.setattr(divergence, "BUFFER_BYTES", 2000)
    draw = random.Random(2)
    # Terms of every length class, and ends of texts that would run together.
    words = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "é" * 9, "é" * 40, "x" * 100, "Ä", "ä", "日本", "🙂", "don't", "x1y", "ß"]
    words += ["".join(draw.choice("abcXYZ") for _ in range(draw.randint(1, 30))) for _ in range(60)]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 20))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "é", "", None])) for _ in range(400)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("...", "yy", "a"), ("word", "yy", "b")] + rows[:20]
    docs = spark.createDataFrame([(*r, "w") for r in rows], "text string, lang string, source string, term string")
    assert audited(docs) == plain_audit(rows)


def test_audit_of_an_empty_table(spark):
    assert audited(spark.createDataFrame([], "text string, lang string, source string")) == {}


def test_audit_job_over_the_odd_tables(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("text", "lang", "source").collect()]
    found = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in jobs.audit_sources(spark, odd_dir).collect()}
    assert found == plain_audit(rows)


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([0, 7, 10 ** 13, 3 * 10 ** 15]), np.array([9 * 10 ** 15] * 4)
    assert divergence.shares(counts, totals).tolist() == [1 + 10 ** 9 * (int(c) + 1) // int(t) for c, t in zip(counts, totals)]


# ---------------------------------------------------------------- hard negatives

def plain_mining(rows: list[tuple], every: int) -> set[tuple]:
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    vectors = {i: [int(np.floor(x * 256)) for x in v] for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    found = set()
    for anchor in (i for i in vectors if i % every == 0):
        score = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items() if i != anchor and len(v) == len(vectors[anchor])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor]][:5]:
            fits = [i for i in order if label[i] != label[anchor] and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            found |= {(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:5], 1)}
    return found


def test_mining_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_BLOCK", 600)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 5)
    monkeypatch.setattr(cover_tree, "LEAF", 8)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 5))
    rows = [(i, (centres[i % 9] + draw.normal(size=5) * .2 * (i % 3)).tolist(), int(i % 9) // 3) for i in range(500)]
    # Copies of one vector, zeros, vectors that take no part, another length, and a label of one row.
    rows += [(500 + i, rows[0][1], i % 2) for i in range(30)] + [(530 + i, [0.0] * 5, i % 2) for i in range(30)]
    rows += [(600, None, 1), (601, [1.0, None, 1.0, 1.0, 1.0], 1), (602, [float("nan")] * 5, 1), (603, [1.0] * 5, None), (604, [float("inf")] * 5, 0),
             (None, [1.0] * 5, 1), (610, [1.0, 2.0], 1), (620, [1.0, 2.0], 0), (630, [1.5, 2.0], 0), (640, [1.0] * 5, 77)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, part int")
    mined = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(mined) == len(set(mined)) and set(mined) == plain_mining(rows, 20)


def test_mining_job_and_empty_table(spark, sf_tiny):
    table = spark.read.parquet(os.path.join(sf_tiny, "embeddings.parquet"))
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in jobs.mine_hard_negatives(table).collect()} == plain_mining(rows, 100)
    assert jobs.mine_hard_negatives(table.limit(0)).count() == 0


def test_the_cover_tree_skips_most_vectors(monkeypatch):
    """Vectors in tight groups: a search reads few leaves, and finds the same as reading all."""
    monkeypatch.setattr(cover_tree, "LEAF", 32)
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * (np.repeat(draw.normal(size=(60, 8)), 50, axis=0) + draw.normal(size=(3000, 8)) * .02))
    tree = cover_tree.CoverTree(vectors, np.arange(3000), np.zeros(3000, dtype=int))
    read = []
    exact = cover_tree.exact_products
    monkeypatch.setattr(cover_tree, "exact_products", lambda v, *rest: (read.append(len(v)), exact(v, *rest))[1])
    (ids, scores), = tree.search(vectors[7], 7, 0, True, [cover_tree.Wanted(-2 ** 63, 2 ** 63 - 1)], 5)
    expected = sorted(((-int(vectors[i] @ vectors[7]), i) for i in range(3000) if i != 7))[:5]
    assert list(zip((-scores).tolist(), ids.tolist())) == expected
    assert sum(read) < 600
