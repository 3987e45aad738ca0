"""Mix the sources of a corpus to target weights, without sorting any rows.

Every document gets a fixed hash. A source that should give ``t`` words gives all documents whose
hash lies under its threshold, so a smaller budget always takes a subset of a larger one. The
threshold is found with histograms: words are summed by source and hash bucket, the bucket in which
the budget runs out is cut into finer buckets, and only that bucket's rows are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import cut_lineage

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Each histogram level splits a bucket 4096 ways; four levels use 48 bits of the hash.
LEVEL_BITS = 12
LEVELS = 4
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[int], share: float, max_repeats: int) -> DataFrame:
    """Target words of each source from its total ``source_size``.

    Sources in code point order, NULL last, take ``weights`` in turn and split ``share`` times all
    words. No target passes ``max_repeats`` times its source; what is over goes to the others by
    weight. ``sizes`` has one row per source.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limited = sizes.select("source", "source_size", (F.col("source_size") * max_repeats).alias("_limit"),
                           F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("_weight"))
    # Sources reach their limits in order of their room per weight. With the first of them at their
    # limits, the others share what is left at one level per weight. That level rises as long as
    # sources hit their limits and falls afterwards, so the largest one is the final one.
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    rest_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = F.max("_level").over(everything)
    return limited.withColumn("_level", rest / rest_weight) \
        .select("source", "source_size", F.least(level * F.col("_weight"), F.col("_limit")).cast("double").alias("target"))


def _prefix(levels: int) -> Column:
    """The first ``levels`` digits of the hash; the bucket of a row after so many cuts."""
    return F.shiftrightunsigned(F.col("_hash"), 64 - LEVEL_BITS * levels)


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Choose how often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, repeats, taken``: one row per row of
    ``docs``, where ``taken = size * repeats`` and ``repeats`` is at most ``max_repeats``. The
    document on a threshold goes to the side that leaves the source nearer its target.

    A NULL text has no words; NULL is a source of its own. Equal rows share a hash and are taken
    together. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    rows = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                       .withColumn("_hash", F.xxhash64(F.lit(SEED), F.col("doc_id"))))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = cut_lineage(targets.withColumn("_whole", whole).select(
        F.col("source").alias("_of"), "source_size", "target", "_whole",
        (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_left")))

    same_source = F.col("source").eqNullSafe(F.col("_of"))
    edge = plan.select("_of", "_left")
    for level in range(LEVELS):
        # After the first cut only rows of the bucket in which the budget runs out matter.
        near = rows.join(edge, same_source & (_prefix(level) == F.col("_bucket")), "left_semi") if level else rows
        histogram = near.groupBy("source", _prefix(level + 1).alias("_next")).agg(F.sum("size").alias("_words"))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_next"))
        summed = histogram.join(edge.select("_of", "_left"), same_source).withColumn("_upto", upto)
        # The first bucket that reaches the budget, or the last one if rounding leaves none.
        short = F.col("_upto") < F.col("_left")
        rank = F.struct(short, F.when(short, -F.col("_next")).otherwise(F.col("_next")))
        found = F.struct("_next", "_words", (F.col("_left") - F.col("_upto") + F.col("_words")).alias("_rest"))
        edge = cut_lineage(summed.groupBy("_of").agg(F.min_by(found, rank).alias("_at")).select(
            "_of", F.col("_at._next").alias("_bucket"), F.col("_at._rest").alias("_left"), F.col("_at._words").alias("_words")))

    # What is left in the bucket is one document; it counts if that comes nearer the target.
    threshold = F.col("_bucket") + F.when(F.col("_left") * 2 >= F.col("_words"), 1).otherwise(0)
    thresholds = edge.select(F.col("_of").alias("_edge_of"), threshold.alias("_threshold"))
    # Saved first: a join of two plain inputs can be split where one source holds most rows.
    plan = cut_lineage(plan.join(thresholds, F.col("_of").eqNullSafe(F.col("_edge_of"))))
    under = (_prefix(LEVELS) < F.col("_threshold")).cast("int")
    return rows.join(plan, same_source) \
        .withColumn("repeats", F.least(F.col("_whole") + under, F.lit(max_repeats)).cast("int")) \
        .select("doc_id", "source", "size", "source_size", "target", "repeats",
                (F.col("size") * F.col("repeats")).alias("taken"))
