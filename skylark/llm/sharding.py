"""Cut a corpus into shards of nearly equal size; equal texts always share a shard.

Texts are ordered by a hash, which deals large and small ones evenly. Equal texts have one hash, so a
hash bucket is never cut. The driver sees only the bucket sizes, whose number is a parameter, and
searches the smallest capacity with which a greedy left-to-right cut needs no more than the wanted
number of shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import cut_lineage

BUCKETS = 1 << 16
# Each shard is numbered in so many pieces at once, so one huge shard is no single task's work.
PIECES = 1024


def greedy_cuts(upto: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Ends of the shards if each takes as many groups as fit; None if ``shards`` don't suffice.

    ``upto`` holds the running total of the group sizes.
    """
    ends, start = [], 0
    while start < len(upto) and len(ends) < shards:
        filled = upto[start - 1] if start else 0
        start = int(np.searchsorted(upto, filled + capacity, side="right"))
        ends.append(start)
    return ends if start == len(upto) else None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut ordered group ``sizes`` into at most ``shards`` runs whose largest total is smallest.

    Of all cuts with that largest total, each border takes the place nearest to an even share.
    Returns the end of each run.
    """
    if not len(sizes):
        return []
    upto = np.cumsum(sizes)
    total = int(upto[-1])
    low, high = max(int(sizes.max()), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(upto, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    # Filling the shards from the right gives the first place where each border may lie.
    backwards = greedy_cuts(np.cumsum(sizes[::-1]), low, shards)
    earliest = [0] * (shards - len(backwards)) + [len(sizes) - e for e in backwards[::-1]][1:] + [len(sizes)]
    ends, start = [], 0
    for n, first in enumerate(earliest, 1):
        latest = int(np.searchsorted(upto, (upto[start - 1] if start else 0) + low, side="right"))
        even = total * n / shards
        nearest = int(np.searchsorted(upto, even))
        if nearest < len(upto) and upto[nearest] - even <= even - (upto[nearest - 1] if nearest else 0):
            nearest += 1
        start = min(max(nearest, first, start), latest)
        ends.append(start)
    return ends


def assign_shards(docs: DataFrame, shards: int, buckets: int = BUCKETS) -> DataFrame:
    """Give each document a shard and a place in it.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row per row of ``docs``. ``size`` is the
    length of the text in UTF-8 bytes plus 8, an index entry. Slots of a shard run from 0 without
    gaps, by ``doc_id`` within each of its pieces. A NULL text counts as an empty one. Repeated rows
    share a shard and take a slot each. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(buckets)).cast("int").alias("_bucket"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).cast("int").alias("_piece")))
    histogram = rows.groupBy("_bucket").agg(F.sum("size").alias("size")).orderBy("_bucket").collect()
    ends = minimax_cuts(np.array([r["size"] for r in histogram], dtype=np.int64), shards)
    last = [histogram[e - 1]["_bucket"] if e else -1 for e in ends[:-1]]
    shard = F.size(F.filter(F.array(*[F.lit(b) for b in last]).cast("array<int>"), lambda b: b < F.col("_bucket")))
    placed = rows.withColumn("shard", shard)
    counts = placed.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("shard").alias("_s"), F.col("_piece").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("doc_id", "text_crc32"))
    # At most shards x PIECES rows, whatever the size of the corpus.
    return placed.withColumn("_row", within) \
        .join(F.broadcast(offsets), (F.col("shard") == F.col("_s")) & (F.col("_piece") == F.col("_p"))) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_row") - 1).cast("bigint").alias("slot"))
