"""The most widespread tokens, from a summary of bounded size instead of a count of the whole vocabulary.

Spark's frequent-items sketch keeps a fixed number of candidate tokens. Its parts are built next to the data and
merged, and its error is a fixed share of everything counted. How many candidates that takes depends on the
tokens per document, never on the number of documents or of different tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.text import tokens
from skylark.session import cut_lineage

# Largest error of an estimate, as a share of the threshold.
ERROR_SHARE = 0.25
# The sketch errs by at most this much of its input, divided by the number of its slots.
SKETCH_ERROR = 3.5
LEAST_TRACKED, MOST_TRACKED = 1 << 16, 1_000_000


def tracked_items(tokens_per_document: float, phi: float) -> int:
    """Candidates that keep the error below ``ERROR_SHARE * phi`` of the documents, within what Spark allows."""
    needed = SKETCH_ERROR * tokens_per_document / (ERROR_SHARE * phi)
    if needed * ERROR_SHARE > MOST_TRACKED:
        raise ValueError(f"documents of {tokens_per_document:.0f} different tokens are too long for a share of {phi}")
    return int(min(MOST_TRACKED, max(LEAST_TRACKED, needed)))


def heavy_tokens(messages: DataFrame, phi: float) -> DataFrame:
    """``token, est_df`` of every token that at least ``phi`` of the documents (``doc_second``) hold.

    Estimates are at most ``ERROR_SHARE * phi`` of the documents too high; no token at the threshold is missing. If
    documents are so long that Spark's largest sketch can't keep this, the error grows up to ``phi`` itself, and beyond
    that the job stops.
    """
    held = cut_lineage(messages.select("doc_second", F.explode(F.array_distinct(tokens("value"))).alias("token")).distinct())
    n_docs = messages.select("doc_second").distinct().count()
    tracked = tracked_items(held.count() / max(1, n_docs), phi)
    found = held.agg(F.call_function("approx_top_k", F.col("token"), F.lit(tracked), F.lit(tracked)).alias("found"))
    return found.select(F.inline("found").alias("token", "est_df")).where(F.col("est_df") >= phi * n_docs)
