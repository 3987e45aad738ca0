"""Exact search for the vectors with the largest inner product, in tiles.

Queries and vectors are dealt into blocks of bounded size. Each pair of a query block and a vector
block is one matrix product; a tile keeps only the best few of each query, and the short lists of a
query are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.llm.batches import row_groups
from skylark.session import cut_lineage

QUERY_BLOCK = 4096
VECTOR_BLOCK = 32768
# Short lists merged at once on each level of the tree.
FAN_IN = 32


def quantised(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; NULL if the vector holds a NULL, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def best_in_tile(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of each query as (row of the query, row of the vector, score).

    ``ids`` ascend; a query never finds the vector with its own id ``own``. Scores are exact: where a
    product could pass what a double holds, whole numbers of any length are used.
    """
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1]) * (len(ids) + 1)
    exact = np.int64 if bound < 2 ** 53 else object
    if exact is object:
        queries, vectors = (np.array([[int(x) for x in row] for row in m.tolist()], dtype=object) for m in (queries, vectors))
    scores = (queries @ vectors.T).astype(exact)
    # One number orders by score, then by smaller id.
    keys = scores * len(ids) + np.arange(len(ids))[::-1]
    lowest = keys.min() - 1
    keys[own[:, None] == ids[None, :]] = lowest
    k = min(k, len(ids))
    best = np.argpartition(keys, len(ids) - k, axis=1)[:, len(ids) - k:] if exact is np.int64 else np.argsort(keys, axis=1)[:, len(ids) - k:]
    row = np.repeat(np.arange(len(own)), k)
    column = best.ravel()
    found = keys[row, column] != lowest
    return row[found], column[found], scores[row[found], column[found]]


def _tiles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, ["q", "v", "dim"]):
            asks = rows.column("asks").to_numpy()
            ids = rows.column("vec_id").to_numpy()
            width = rows.column("dim")[0].as_py()
            flat = rows.column("x").combine_chunks().flatten().to_numpy().reshape(len(ids), width)
            queries, vectors = np.flatnonzero(asks), np.flatnonzero(~asks)
            vectors = vectors[np.argsort(ids[vectors])]
            for at in range(0, len(queries) if len(vectors) else 0, 128):
                part = queries[at:at + 128]
                row, column, score = best_in_tile(flat[part], flat[vectors], ids[vectors], ids[part], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part][row]), pa.array(ids[vectors][column]),
                     pa.array([int(s) for s in score], pa.int64()), pa.array(np.full(len(row), rows.column("v")[0].as_py()))],
                    ["query_id", "vec_id", "score", "part"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int, query_block: int = QUERY_BLOCK,
            vector_block: int = VECTOR_BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows under ``is_query`` ask, all others and other
    queries answer. Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query
    with fewer candidates gets them all. Rows with a NULL id, a NULL vector or a component that is
    NULL or not finite take no part; only vectors of one length meet. An id that repeats counts once,
    with its smallest vector. Scores must fit a long. An empty table gives an empty result.
    """
    usable = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", quantised(F.col("embedding")).alias("x"), is_query.alias("asks"))
    usable = cut_lineage(usable.where(F.col("x").isNotNull()).groupBy("vec_id").agg(F.min("x").alias("x"), F.max("asks").alias("asks"))
                         .withColumn("dim", F.size("x")))
    n_vectors, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    v_blocks, q_blocks = -(-n_vectors // vector_block) or 1, -(-n_queries // query_block) or 1
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = usable.where("asks").withColumn("q", F.pmod(place, F.lit(q_blocks)).cast("int")).withColumn("v", every(v_blocks))
    answering = usable.withColumn("asks", F.lit(False)).withColumn("v", F.pmod(place, F.lit(v_blocks)).cast("int")).withColumn("q", every(q_blocks))
    tiles = asking.select("q", "v", "dim", "vec_id", "asks", "x").unionByName(answering.select("q", "v", "dim", "vec_id", "asks", "x"))
    lists = tiles.repartition("q", "v", "dim").sortWithinPartitions("q", "v", "dim") \
        .mapInArrow(_tiles(k), "query_id bigint, vec_id bigint, score bigint, part bigint")
    order = [F.col("score").desc(), F.col("vec_id")]
    while v_blocks > 1:
        v_blocks = -(-v_blocks // FAN_IN)
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN))
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order))) \
            .where(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return lists.select("query_id", rank.alias("rank"), "vec_id", "score")
