"""How far the sources of a language differ in the words they use.

Every task counts the terms of its texts with :mod:`skylark.llm.terms`; only counts are shuffled. The terms
that enough documents of a language hold are dealt into tiles of bounded size, and each tile compares all
sources of the language term by term. A tile carries the totals of the sources with it, so nothing is
collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.terms import count_terms
from skylark.session import cut_lineage

MIN_DOCS = 3
TOP_TERMS = 200
# Shares are whole parts of this.
SCALE_STEPS = 3
STEP = 1000
# Texts packed at once, and counts compared at once.
BUFFER_BYTES = 16 << 20
ROWS_PER_TILE = 200_000
CELLS_AT_ONCE = 1 << 22
# One language may have most of the counts; they meet its totals in so many parts.
SALTS = 512

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
FINDINGS = "lang string, source string, part string, item string, value bigint"


def _count_buffer(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    rows = rows.set_column(rows.column_names.index("text"), "text", rows["text"].cast(pa.large_string()))
    names = rows.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([]).sort_by([("lang", "ascending"), ("source", "ascending")])
    ordered = rows.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    lang, source = (ordered[c].combine_chunks() for c in ("lang", "source"))
    new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(source[1:], source[:-1]))
    groups = np.concatenate(([0], np.cumsum(new.to_numpy(zero_copy_only=False), dtype=np.int64)))
    lang, source = names["lang"].combine_chunks(), names["source"].combine_chunks()
    # One row without a term for every group, so that groups without any are known too.
    nothing = pa.array(np.zeros(len(names), dtype=np.int64))
    yield pa.RecordBatch.from_arrays([lang, source, pa.nulls(len(names), pa.string()), nothing, nothing], ["lang", "source", "term", "n", "docs"])
    for group, term, n, docs in count_terms(ordered["text"].combine_chunks(), groups):
        at = pa.array(group)
        part = pa.RecordBatch.from_arrays([lang.take(at), source.take(at), term.cast(pa.string()), pa.array(n), pa.array(docs)],
                                          ["lang", "source", "term", "n", "docs"])
        yield from (part.slice(i, 1 << 16) for i in range(0, part.num_rows, 1 << 16))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BUFFER_BYTES:
            yield from _count_buffer([b for b in held if b.num_rows])
            held, size = [], 0
    if any(b.num_rows for b in held):
        yield from _count_buffer([b for b in held if b.num_rows])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` for every group and term, and a row with a NULL term for every group."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], "text")
    return texts.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)``, exact for totals up to 9 * 10^15: long division by thousands."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * STEP, totals)
        share = share * STEP + digits
    return share + 1


def distances(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // other


def _compare_tile(tile: pa.Table) -> pa.Table:
    """All findings of one tile: the part of each pair of sources, and each source's most telling terms."""
    heads = tile.filter(pc.is_null(tile["term"])).sort_by("source")
    rows = tile.filter(pc.is_valid(tile["term"])).sort_by("term")
    sources, vocabulary = heads["source"].combine_chunks(), heads["vocabulary"][0].as_py()
    kept = heads["total"].to_numpy()
    totals = np.append(kept, kept.sum()) + vocabulary
    found: list[tuple] = []
    pairs = np.zeros((len(sources), len(sources)), dtype=np.int64)
    if rows.num_rows:
        encoded = rows["term"].combine_chunks().dictionary_encode()
        terms, term = encoded.dictionary, encoded.indices.to_numpy()
        source, n = pc.index_in(rows["source"], sources).to_numpy(), rows["n"].to_numpy()
        per_step = max(1, CELLS_AT_ONCE // len(totals))
        for low in range(0, len(terms), per_step):
            begin, end = np.searchsorted(term, (low, low + per_step))
            counts = np.zeros((min(per_step, len(terms) - low), len(totals)), dtype=np.int64)
            counts[term[begin:end] - low, source[begin:end]] = n[begin:end]
            counts[:, -1] = counts.sum(axis=1)
            share = shares(counts, totals)
            for s in range(len(sources)):
                pairs[s] += distances(share[:, s:s + 1], share[:, :-1]).sum(axis=0)
                telling = np.flatnonzero((counts[:, s] > 0) & (share[:, s] > share[:, -1]))
                value = distances(share[telling, s], share[telling, -1])
                # Terms ascend, and a stable sort keeps them so among equals.
                best = np.argsort(-value, kind="stable")[:TOP_TERMS]
                found.append((np.full(len(best), s), "term", terms.take(pa.array(telling[best] + low)), value[best]))
    for s in range(len(sources)):
        others = np.flatnonzero(np.arange(len(sources)) != s)
        found.append((np.full(len(others), s), "pair", sources.take(pa.array(others)), pairs[s, others]))
    lang = heads["lang"][0]
    return pa.concat_tables([pa.table({"lang": pa.repeat(lang, len(at)), "source": sources.take(pa.array(at)), "part": pa.repeat(part, len(at)),
                                       "item": item, "value": pa.array(value)}) for at, part, item, value in found])


def audit_sources(docs: DataFrame) -> DataFrame:
    """Rank, for each source of a language, the sources that differ most from it and the terms it favours most.

    ``docs`` has ``text``, ``lang`` and ``source``; NULLs count as empty. Terms in fewer than ``MIN_DOCS``
    documents of a language are left out, and a term weighs by how its share of a source's words departs from
    its share elsewhere. Returns ``lang, source, part, item, value, rank``: in part ``pair`` every other source
    of the language, in part ``term`` at most ``TOP_TERMS`` terms. Equal values are ordered by item. A language
    with one source has no pairs; without kept terms, pairs have the value 0. Repeated rows count as often as
    they come, other columns are ignored, and an empty table gives an empty result.

    A text is packed whole, in about ten times its size of memory.
    """
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    first = F.row_number().over(Window.partitionBy("lang", "term").orderBy("source")) == 1
    counts = term_counts(docs).withColumns({"_docs": in_lang, "_first": first})
    kept = cut_lineage(counts.where(F.col("term").isNull() | (F.col("_docs") >= MIN_DOCS)).select("lang", "source", "term", "n", "_first"))
    has_term = F.col("term").isNotNull()
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_if(has_term & F.col("_first")).alias("vocabulary"), F.greatest(F.lit(1), F.ceil(F.count("term") / ROWS_PER_TILE)).alias("_tiles"))
    nothing = F.lit(None)
    heads = sources.join(langs, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_tiles") - 1)).alias("tile"), "source",
                                               nothing.cast("string").alias("term"), nothing.cast("bigint").alias("n"), "total", "vocabulary")
    salted = langs.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = kept.where(has_term).withColumn("_salt", F.pmod(F.hash("term"), F.lit(SALTS))).join(salted, ["lang", "_salt"]).select("lang", F.pmod(F.xxhash64("term"), F.col("_tiles")).alias("tile"), "source", "term", "n",
                                                           nothing.cast("bigint").alias("total"), nothing.cast("bigint").alias("vocabulary"))
    found = heads.unionByName(rows).groupBy("lang", "tile").applyInArrow(_compare_tile, FINDINGS) \
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
