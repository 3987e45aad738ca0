"""Mine hard negatives: vectors of another label that score almost as high as a vector of the same label.

First every anchor finds its best vectors of the same label, then the best ones of other labels within a
window below each of these scores. Both searches deal the vectors into blocks of bounded size; a task builds
a :mod:`cover tree <skylark.llm.cover_tree>` of a block once and searches it for many anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.batches import row_groups
from skylark.llm.cover_tree import CoverTree, Wanted
from skylark.llm.neighbours import quantised
from skylark.session import cut_lineage

# Components of the vectors of a block, and anchors searched by one task.
COMPONENTS_PER_BLOCK = 1 << 19
ANCHORS_PER_BLOCK = 4096
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
EVERYTHING = Wanted(-(2 ** 63), 2 ** 63 - 1)


def _search_blocks(k: int, same_label: bool, least: int, most: int):
    def window(score: int | None) -> Wanted:
        return EVERYTHING if score is None else Wanted(-(-least * score // 100), most * score // 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, tree_key = None, None
        for rows in row_groups(batches, ["block", "part", "dim", "q", "asks"]):
            key = tuple(rows[c][0].as_py() for c in ("block", "part", "dim", "q"))
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), key[2])
            if not rows["asks"][0].as_py():
                tree, tree_key = CoverTree(vectors, ids, labels), key
                continue
            if tree_key != key:
                continue  # nothing to find for these anchors
            found = []
            for row, positives in enumerate(rows["positives"].to_pylist()):
                positives = positives or [{"vec_id": None, "score": None}]
                best = tree.search(vectors[row], ids[row], labels[row], same_label, [window(p["score"]) for p in positives], k)
                found += [(int(ids[row]), p["vec_id"], p["score"], i, s) for p, b in zip(positives, best) for i, s in zip(*(c.tolist() for c in b))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _search(vectors: DataFrame, anchors: DataFrame, q_blocks: int, run) -> DataFrame:
    """Search ``vectors`` for ``anchors``, which both know their ``block`` and ``part``; vectors go to every block of anchors."""
    own = F.pmod(F.xxhash64("vec_id"), F.lit(q_blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
    columns = ["block", "part", "dim", "q", "asks", "vec_id", "label", "x", "positives"]
    none = F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>")
    rows = vectors.withColumns({"asks": F.lit(False), "positives": none}).withColumn("q", each).select(columns) \
        .unionByName(anchors.withColumns({"asks": F.lit(True), "q": own}).select(columns))
    return rows.repartition("block", "part", "dim", "q").sortWithinPartitions("block", "part", "dim", "q", "asks").mapInArrow(run, FOUND)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in a window of scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, a whole number; rows under ``is_anchor`` are
    anchors as well. A score is the inner product of ``floor(256 * x)``. A negative has another label and a
    score of ``least`` to ``most`` percent of the positive's. Equal scores are ordered by smaller ``vec_id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; where fewer exist,
    all are returned, and a positive without any has no row.

    Rows with a NULL id, label or vector, or a component that is NULL or not finite, take no part; only
    vectors of one length meet. An id that repeats counts once, with its smallest vector and label. Scores
    must fit a long. An empty table gives an empty result.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), quantised(F.col("embedding")).alias("x"), is_anchor.alias("_anchor"))
    rows = usable.where(F.col("x").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("x", "label")).alias("_row"), F.max("_anchor").alias("_anchor"))
    rows = cut_lineage(rows.select("vec_id", "_row.*", "_anchor").withColumn("dim", F.size("x")))
    # Single numbers: how many blocks there are.
    components, n_anchors = rows.agg(F.coalesce(F.sum("dim"), F.lit(0)), F.count_if("_anchor")).first()
    blocks_of = lambda components: F.greatest(F.lit(1), F.ceil(components / COMPONENTS_PER_BLOCK)).cast("int")
    q_blocks = max(1, -(-n_anchors // ANCHORS_PER_BLOCK))
    anchors, place = rows.where("_anchor"), F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))

    # A label's vectors are split where it has many.
    parts = rows.groupBy("label").agg(blocks_of(F.sum("dim")).alias("_parts"))
    by_label = lambda df, part: df.join(parts, "label").withColumn("part", part).withColumn("block", F.col("label"))
    no_positives = F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>")
    same = _search(by_label(rows, F.pmod(place, F.col("_parts")).cast("int")), by_label(anchors, every(F.col("_parts"))).withColumn("positives", no_positives),
                   q_blocks, _search_blocks(positives, True, least, most))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    wanted = same.withColumn("_rank", rank("anchor_id")).where(F.col("_rank") <= positives) \
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))

    n_blocks = F.lit(max(1, -(-components // COMPONENTS_PER_BLOCK)))
    everywhere = rows.withColumns({"block": F.pmod(place, n_blocks), "part": F.lit(0)})
    asking = anchors.join(wanted, "vec_id").withColumn("block", every(n_blocks)).withColumn("part", F.lit(0))
    others = _search(everywhere, asking, q_blocks, _search_blocks(negatives, False, least, most))
    return others.withColumn("rank", rank("anchor_id", "positive_id")).where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
