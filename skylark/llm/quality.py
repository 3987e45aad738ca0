"""Quality rules whose limits follow the corpus.

Fixed cut-offs misjudge sources that are unusual as a whole. Here every language and source gets its
own limits: mergeable quantile sketches describe the usual range of each measure, and a document is
dropped if it lies far outside. The fewer documents a source has, the more its limits lean towards those of
its language, and these in turn towards those of the whole corpus. Documents below a few fixed floors are dropped before
and don't count towards the ranges.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm.mixing import WORD
from skylark.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Measures as shares, each with the least distance from the upper quartile that counts as far.
MARGINS = {"symbol_share": 0.02, "dup_line_share": 0.2, "repeat_share": 0.2, "word_length": 4.0}
# Distance from the upper quartile in quartile ranges, as for far outliers in a box plot.
FENCE = 3.0
# With so many documents, a group's own limits and those of the next wider group weigh the same.
EVEN_DOCS = 20


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _twins(rows: Column, same) -> Column:
    """Of sorted ``rows`` those that are the ``same`` as a neighbour."""
    return F.filter(rows, lambda x, i: F.coalesce(same(x, F.get(rows, i + 1)), F.lit(False))
                    | F.coalesce(same(x, F.get(rows, i - 1)), F.lit(False)))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in ``words``.

    Windows are sorted by a 32-bit hash with their position behind it. Only those whose hash repeats
    are compared word by word, so the count is exact.
    """
    window = lambda i: F.struct(F.get(words, i).alias("a"), F.get(words, i + 1).alias("b"), F.get(words, i + 2).alias("c"), i.alias("at"))
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.shiftleft(
        F.hash(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).cast("bigint"), 32) + i)
    likely = _let(F.sort_array(hashed), lambda h: _twins(h, lambda x, y: F.shiftright(x, 32) == F.shiftright(y, 32)))
    exact = _let(F.sort_array(F.transform(likely, lambda x: window(x.bitwiseAND(0xFFFFFFFF).cast("int")))), lambda w: _twins(
        w, lambda x, y: (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])))
    # Windows overlap: each adds the words that the one before it does not reach.
    count = F.aggregate(F.sort_array(F.transform(exact, lambda w: w["at"])), F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")),
                        lambda acc, at: F.struct(at.alias("at"), (acc["n"] + F.least(F.lit(3), at - acc["at"])).alias("n")),
                        lambda acc: acc["n"])
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(count)


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each whole ``text``; see :func:`apply_rules` for the columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), repeated_words(words).cast("bigint").alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", counted.alias("_counted"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("_lines")) \
        .select("doc_id", "lang", "source", "_counted.n_words", "word_chars", "n_symbols", F.col("_lines.dup").cast("bigint").alias("n_dup_lines"),
                "_counted.n_repeat_words", F.col("_lines.all").alias("n_lines"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measure and judge every document.

    Returns ``doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, base_failed, kept``, one row per row of ``docs``. ``base_failed`` marks texts under 50 words or
    with more than half of their words in repeated three-word windows. ``kept`` also asks that no
    measure lies far above what is usual for the language and source; with few documents to tell, what is usual
    for the language and for the whole table counts too. A NULL language or source is a
    group of its own. A NULL text has no words. Other columns are ignored.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    shares = {"symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
              "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
              "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = cut_lineage(measure(docs).withColumns(shares).withColumn("base_failed", failed))
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MARGINS]
    limits = F.struct(*[(F.get(f"_{m}", F.lit(1)) + F.greatest(FENCE * (F.get(f"_{m}", F.lit(1)) - F.get(f"_{m}", F.lit(0))), F.lit(margin))).alias(m)
                        for m, margin in MARGINS.items()])
    usual = cut_lineage(measured.where(~F.col("base_failed"))
                        .groupingSets([["lang", "source"], ["lang"], []], "lang", "source")
                        .agg(*quartiles, F.count(F.lit(1)).alias("_docs"), F.grouping_id().alias("_level"))
                        .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "_docs", "_level", limits.alias("_max")))
    own = F.col("_docs") ** 2 / (F.col("_docs") ** 2 + EVEN_DOCS ** 2)
    blend = lambda wider: F.struct(*[(F.pow(f"_max.{m}", own) * F.pow(wider[m], 1 - own)).alias(m) for m in MARGINS])
    of_all = usual.where(F.col("_level") == 3).select("_max").scalar()
    of_lang = usual.where(F.col("_level") == 1).select(F.col("_lang").alias("_in"), blend(of_all).alias("_wider"))
    # Saved first: a join of two plain inputs can be split where one source holds most rows.
    limits = cut_lineage(usual.where(F.col("_level") == 0).join(of_lang, F.col("_lang").eqNullSafe(F.col("_in"))).select(
        "_lang", "_source", blend(F.col("_wider")).alias("_max")))
    far = reduce(or_, [F.coalesce(F.col(m) > F.col(f"_max.{m}"), F.lit(False)) for m in MARGINS])
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & ~far) \
        .select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "base_failed", "kept")
