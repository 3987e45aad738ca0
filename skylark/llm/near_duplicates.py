"""Join documents whose word n-grams overlap, with a forest of MinHash prefix tries.

1. Each text becomes the set of its five-word shingles and a MinHash signature of it. Texts with one
   set are one node from here on, so exact copies cost nothing.
2. The signature is cut into the labels of several prefix tries. Nodes under one prefix are
   candidates. The prefix starts long and is shortened until pairs at the wanted similarity meet in
   some trie with the target probability.
3. Within a prefix, whole signatures are compared; those that look alike are linked to one of them.
   Linked nodes form neighbourhoods.
4. Inside each neighbourhood all pairs are verified on the shingles themselves. Pairs are counted in
   the task and never written out; neighbourhoods too large for one task are split into tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm.batches import row_groups
from skylark.session import cut_lineage

SHINGLE_WORDS = 5
HASHES = 128
LONGEST_PREFIX = 8
TARGET_RECALL = 0.998
# How far a signature's estimate may fall below the wanted similarity: four standard deviations.
ESTIMATE_SLACK = 0.15
# Nodes that one task compares with each other.
BLOCK = 2048
_FACTORS = (np.random.RandomState(5).randint(0, 2 ** 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1))[:, None]


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; a shorter text is one n-gram, an empty one none."""
    words = text.encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + count]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    low = grams.astype(np.uint32)
    least = np.full(HASHES, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[None, at:at + 2048] * _FACTORS).min(axis=1), out=least)
    return least


def prefix_length(similarity: float, recall: float = TARGET_RECALL) -> int:
    """Shorten the tries' prefix until pairs of ``similarity`` share one with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity ** length) ** (HASHES // length) < recall:
        length -= 1
    return length


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "text_hash", "node", "signature"])


def _tiled(members: DataFrame, group: str, size: str) -> DataFrame:
    """Add ``i, j``: the tiles in which a row meets the rest of its ``group`` of ``size`` rows."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tiled = members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return tiled.withColumn("i", F.least("_own", "_other")).withColumn("j", F.greatest("_own", "_other")) \
        .repartition(group, "i", "j").sortWithinPartitions(group, "i", "j", "node")


def _link_alike(floor: float):
    """Link the nodes of each prefix whose signatures agree in at least ``floor`` of all places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, ["bucket", "i", "j"]):
            nodes = rows.column("node").to_pylist()
            signs = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(len(nodes), HASHES)
            left, links = np.arange(len(nodes)), []
            while len(left):
                first, left = left[0], left[1:]
                reached = [first]
                while reached and len(left):
                    alike = (signs[left] == signs[reached.pop()]).mean(axis=1) >= floor
                    reached += left[alike].tolist()
                    links += [(nodes[first], nodes[n]) for n in left[alike]]
                    left = left[~alike]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links)], ["a", "b"])
    return run


def _verify(similarity: float):
    """Count each node's partners in its tile and link it to the least node it hangs together with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, ["place", "i", "j"]):
            # A repeated document comes more than once.
            kept = {n: at for at, n in enumerate(rows.column("node").to_pylist())}
            nodes, at = sorted(kept), [kept[n] for n in sorted(kept)]
            rows = rows.take(at)
            sets = [shingles(t) for t in rows.column("text").to_pylist()]
            own, weight = rows.column("_own").to_numpy(), rows.column("n_texts").to_numpy()
            across = rows.column("i")[0] != rows.column("j")[0]
            sizes = np.array([len(s) for s in sets])
            distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            mark, group = np.zeros(len(distinct), np.int64), np.arange(len(nodes))
            links = np.zeros(len(nodes), np.int64)
            for n in range(len(nodes)):
                mine = ids[starts[n]:starts[n] + sizes[n]]
                mark[mine] = 1
                shared = np.add.reduceat(mark[ids], starts)
                mark[mine] = 0
                near = shared >= similarity * (sizes + sizes[n] - shared)
                near[n] = False
                if across:
                    near &= own != own[n]
                links[n] = weight[near].sum()
                joined = np.unique(group[near])
                if len(joined) and (len(joined) > 1 or joined[0] != group[n]):
                    joined = np.append(joined, group[n])
                    group[np.isin(group, joined)] = joined.min()
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.binary()), pa.array(links), pa.array([nodes[g] for g in group], pa.binary())],
                ["node", "links", "root"])
    return run


def components(links: DataFrame) -> DataFrame:
    """The connected components of the links ``a, b`` as ``node, root``; the least node is the root.

    Each round links all larger neighbours of a node to its least neighbour, then the smaller ones.
    Nothing is gathered by node, so a node with very many links is no problem.
    """
    def relink(edges: DataFrame, keep: Column, own: bool) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("_least")).select(F.col("a").alias("_a"), F.least("_a", "_least").alias("root"))
        moved = edges.join(least, F.col("a") == F.col("_a")).where(keep).select(F.col("b").alias("a"), F.col("root").alias("b"))
        return (moved.union(least.select("_a", "root")) if own else moved).where("a != b").distinct()

    edges, seen = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = relink(both, F.col("b") > F.col("a"), own=False)
        edges = cut_lineage(relink(edges, F.lit(True), own=True))
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def join_similar(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns ``doc_id, class_id, n_links, n_copies``, one row per row of ``docs``. ``class_id`` is the
    smallest ``doc_id`` among all documents connected by links; ``n_links`` counts the different texts
    a document is similar to, and ``n_copies`` the rows with its very shingles. Words are split at
    ASCII white space and compared as they are. A text of fewer than five words is one shingle; a
    NULL, empty or blank text is similar to nothing and a class of its own. ``doc_id`` may have any type
    that can be ordered, also a struct. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketches = cut_lineage(texts.mapInArrow(_sketch, f"doc_id {id_type}, text_hash bigint, node binary, signature binary"))
    by_text = sketches.where("node IS NOT NULL").groupBy("node", "text_hash") \
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"), F.first("signature").alias("signature"))
    nodes = cut_lineage(by_text.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.sum("n").alias("n_copies"), F.count(F.lit(1)).alias("n_texts"),
        F.first("signature").alias("signature")))

    length = prefix_length(similarity)
    prefixes = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", 1 + t * length * 4, length * 4)) for t in range(HASHES // length)])
    postings = nodes.select("node", F.explode(prefixes).alias("bucket"))
    # Tries often hold the same nodes under some prefix; one of those is enough.
    buckets = postings.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("_all"), F.min("node").alias("_least")) \
        .where("n > 1").groupBy("n", "_all", "_least").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    candidates = postings.join(buckets, "bucket").join(nodes.select("node", "signature"), "node")
    alike = _tiled(candidates, "bucket", "n").select("bucket", "i", "j", "node", "signature") \
        .mapInArrow(_link_alike(similarity - ESTIMATE_SLACK), "a binary, b binary")

    found = components(cut_lineage(alike))
    around = found.union(found.select("root", "root").distinct())
    sizes = around.groupBy("root").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("root", "_root")
    members = around.join(sizes, F.col("root") == F.col("_root")).join(nodes.drop("signature", "n_copies"), "node") \
        .select("node", "size", "n_texts", F.xxhash64("root").alias("place"), F.col("sample.doc_id").alias("_doc"), F.col("sample.text_hash").alias("_hash"))
    members = members.join(texts, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")))
    verified = cut_lineage(_tiled(members, "place", "size").select("place", "i", "j", "_own", "node", "n_texts", "text")
                           .mapInArrow(_verify(similarity), "node binary, links bigint, root binary"))

    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.select("node", "sample.doc_id", "n_copies", "n_texts") \
        .join(components(verified.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left") \
        .withColumn("root", F.coalesce("root", "node")).join(links, "node", "left")
    first = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = linked.join(first, "root").select("node", "class_id", "n_copies", (F.coalesce("links", F.lit(0)) + F.col("n_texts") - 1).alias("n_links"))
    return sketches.select("doc_id", "node").join(classes, "node", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
