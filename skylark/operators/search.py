"""Full-text search: the stored documents most similar to each passage by TF-IDF cosine.

The passages are the small side and go to every task. All tokens of a document count for
its length, but only those that passages share are gathered in its row; a task multiplies
many rows with the passages at a time and passes on only the best, so no row is made per
match. Documents are tokenised again for each step, which costs less than storing their
tokens. Dividing by text length cancels out in a cosine, so a token weighs its occurrences
times its IDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.functions.text import tokens
from skylark.operators.scan import top_k
from skylark.session import cut_lineage

# Documents and passages that are multiplied at a time; they bound a task's memory.
DOCUMENTS_AT_ONCE = 512
PASSAGES_AT_ONCE = 256


def token_occurrences(texts: DataFrame, key: str) -> DataFrame:
    """``key, token, n`` for every token of every text.

    Equal tokens stand together once a text is sorted, so each row is counted by itself and nothing is held for
    a whole partition. Only where a key comes again are the counts of its rows added up.
    """
    words, ends = F.col("_words"), F.col("_ends")
    with_ends = texts.select(key, F.sort_array(tokens("text")).alias("_words")).withColumn("_ends", F.filter(
        F.transform(words, lambda _, i: i + 1), lambda end: ~F.get(words, end).eqNullSafe(F.get(words, end - 1))))
    counts = F.transform(ends, lambda end, i: F.struct(
        F.get(words, end - 1).alias("token"), (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("bigint").alias("n")))
    counted = with_ends.select(key, F.inline(counts))
    if texts.groupBy(key).count().where("count > 1").isEmpty():
        return counted
    return counted.groupBy(key, "token").agg(F.sum("n").alias("n"))


def weighted(occurrences: DataFrame, idf: DataFrame, key: str, name: str = "token") -> DataFrame:
    """``key, token, weight`` without the tokens that weigh nothing; ``name`` is the column of ``idf`` that names a token."""
    return occurrences.join(idf, "token").select(key, name, (F.col("n") * F.col("idf")).alias("weight"))


def unit_length(weights: DataFrame, key: str) -> DataFrame:
    """``weights`` scaled so that the squares of each text's weights add up to 1."""
    squares = F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key))
    return weights.withColumn("weight", F.col("weight") / F.sqrt(squares))


def score_against(asked: pd.DataFrame, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function for ``mapInPandas`` that scores documents (``doc_id``, ``terms``, ``weights``) against passages.

    ``asked`` has ``item_id, term, weight``. Of the documents that are multiplied together, each passage keeps the best ``k``.
    """
    items = np.unique(asked["item_id"])
    parts = [asked[asked["item_id"].isin(items[n:n + PASSAGES_AT_ONCE])] for n in range(0, len(items), PASSAGES_AT_ONCE)]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id")
            for part in parts:
                ids, item = np.unique(part["item_id"], return_inverse=True)
                terms, place = np.unique(part["term"], return_inverse=True)
                passages = np.zeros((len(terms), len(ids)))
                passages[place, item] = part["weight"]
                for n in range(0, len(batch), DOCUMENTS_AT_ONCE):
                    some = batch.iloc[n:n + DOCUMENTS_AT_ONCE]
                    row, term = np.repeat(np.arange(len(some)), some["terms"].map(len)), np.concatenate(some["terms"].to_numpy())
                    column = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                    shared = terms[column] == term
                    documents = np.zeros((len(some), len(terms)))
                    documents[row[shared], column[shared]] = np.concatenate(some["weights"].to_numpy())[shared]
                    scores = documents @ passages
                    # A stable sort leaves equal scores in the order of ``doc_id``.
                    best = np.argsort(-np.round(scores, 9), axis=0, kind="stable")[:k]
                    found = pd.DataFrame({"item_id": np.tile(ids, len(best)), "doc_id": some["doc_id"].to_numpy()[best.ravel()],
                                          "score": np.minimum(np.take_along_axis(scores, best, axis=0).ravel(), 1.0)})
                    yield found[found["score"] > 0]

    return score


def search(documents: DataFrame, passages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) most similar to each passage (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``. Equal scores, up to nine decimals, are ordered by
    ``doc_id``. Texts without a word of any weight, NULL ones included, find nothing and are not found.
    """
    stored = documents.where(F.col("text").isNotNull())
    postings = token_occurrences(stored, "doc_id")
    idf = cut_lineage(postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
                      .select("token", F.log10(stored.agg(F.count(F.lit(1))).scalar() / F.col("df")).alias("idf")).where("idf > 0"))
    in_passages = cut_lineage(unit_length(weighted(token_occurrences(passages.where("item_id IS NOT NULL"), "item_id"), idf, "item_id"), "item_id"))
    terms = cut_lineage(in_passages.select("token").distinct().join(idf, "token").withColumn("term", F.monotonically_increasing_id()))
    asked = in_passages.join(terms, "token").select("item_id", "term", "weight").toPandas()
    found = postings.where("doc_id IS NOT NULL")
    # The tokens of a partition fit in memory as each comes once, so the many postings need no sort.
    lengths = weighted(found, idf.hint("shuffle_hash"), "doc_id").groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length"))
    in_documents = weighted(found, F.broadcast(terms), "doc_id", "term").repartition("doc_id") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("term", "weight")).alias("_words")).join(lengths.hint("shuffle_hash"), "doc_id") \
        .select("doc_id", F.col("_words.term").alias("terms"), F.transform("_words.weight", lambda w: w / F.col("_length")).alias("weights"))
    types = {**dict(passages.dtypes), **dict(documents.dtypes)}
    scored = in_documents.mapInPandas(score_against(asked, k), f"item_id {types['item_id']}, doc_id {types['doc_id']}, score double")
    return top_k(scored, ["item_id"], [F.desc(F.round("score", 9)), F.asc("doc_id")], k, salt=F.pmod(F.xxhash64("doc_id"), F.lit(32))) \
        .select("item_id", "rank", "doc_id", "score")
