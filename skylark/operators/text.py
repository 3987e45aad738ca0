"""TF-IDF over a line feed where a document is one whole second of arrivals.

Plan shape (batch): messages are de-duplicated by offset (one shuffle of the raw
text), tokens are exploded and counted per ``(second, token)`` with a map-side
partial aggregate, and every later step works on those postings. Document ids
are dense ranks of the seconds, computed per hour and offset by earlier hours,
so no single task sees all documents. Joins against per-document and per-token
tables are left to AQE: it broadcasts them while small and otherwise uses a
sort-merge join with skew splitting for very common tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.stats import floor_seconds
from skylark.functions.text import tokens
from skylark.operators.scan import dense_numbering
from skylark.session import cut_lineage


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per offset with a non-NULL value, stamped with its document second.

    Rows sharing an offset are copies, so a key-only ``distinct`` (a hash
    aggregate without buffers) removes them.
    """
    return (feed.where(F.col("value").isNotNull())
            .select("offset", "arrival_ts", "value").distinct()
            .withColumn("doc_second", F.date_trunc("second", F.col("arrival_ts"))))


def document_seconds(feed: DataFrame) -> DataFrame:
    """The seconds holding at least one non-NULL message (copies share their second)."""
    return feed.where(F.col("value").isNotNull()).select(F.date_trunc("second", "arrival_ts").alias("doc_second"))


def document_ids(messages: DataFrame) -> DataFrame:
    """``doc_second -> doc_id``: the seconds with a message, numbered 1, 2, ... in time order."""
    return dense_numbering(messages, "doc_second", floor_seconds("doc_second", 3600), "doc_id")


def number_documents(messages: DataFrame) -> DataFrame:
    """``doc_id, second_start, n_lines`` (distinct messages, blank ones included)."""
    lines = messages.groupBy("doc_second").agg(F.count(F.lit(1)).alias("n_lines"))
    return (document_ids(messages).join(lines, "doc_second")
            .select("doc_id", F.col("doc_second").alias("second_start"), "n_lines"))


def assemble_documents(messages: DataFrame, docs: DataFrame, chunk_lines: int = 256) -> DataFrame:
    """``doc_id, text, n_lines``: each document's messages in offset order joined by one space.

    Messages are first joined within fixed-size offset ranges, then the (few)
    pieces of a document are ordered and joined, so sorting a large document is
    spread over many tasks.
    """
    pieces = (messages
              .withColumn("_piece", F.floor(F.col("offset") / chunk_lines))
              .groupBy("doc_second", "_piece")
              .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("_lines"),
                   F.count(F.lit(1)).alias("_n"))
              .select("doc_second", "_piece", "_n",
                      F.array_join(F.transform("_lines", lambda s: s.getField("value")), " ").alias("_text")))
    whole = (pieces.groupBy("doc_second")
             .agg(F.array_sort(F.collect_list(F.struct("_piece", "_text"))).alias("_parts"),
                  F.sum("_n").alias("n_lines"))
             .select("doc_second", "n_lines",
                     F.array_join(F.transform("_parts", lambda s: s.getField("_text")), " ").alias("text")))
    return docs.join(whole, "doc_second").select("doc_id", "text", F.col("n_lines").cast("bigint"))


def token_counts(messages: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, token, n, doc_tokens`` for every token occurring in a document."""
    exploded = messages.select("doc_second", F.explode(tokens("value")).alias("token"))
    counts = exploded.groupBy("doc_second", "token").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("doc_second").agg(F.sum("n").alias("doc_tokens"))
    per_doc = docs.join(sizes, "doc_second")
    return counts.join(per_doc, "doc_second").select("doc_id", "token", "n", "doc_tokens")


def term_frequency(counts: DataFrame) -> DataFrame:
    """``doc_id, token, tf`` with ``tf = occurrences / tokens in the document``."""
    return counts.select("doc_id", "token", (F.col("n") / F.col("doc_tokens")).alias("tf"))


def term_stats(tf: DataFrame) -> DataFrame:
    """``token, df, first_doc_id, last_doc_id`` in one fused aggregate."""
    return tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"),
                                   F.min("doc_id").alias("first_doc_id"),
                                   F.max("doc_id").alias("last_doc_id"))


def weight_terms(tf: DataFrame, stats: DataFrame, idf: str = "last_seen",
                 n_docs: DataFrame | None = None) -> DataFrame:
    """``doc_id, token, tf, idf, tfidf``.

    ``idf="last_seen"``: ``log10(last_doc_id / df)``, the running form where the
    numerator is the newest document holding the token. ``idf="corpus"``:
    ``log10(N / df)`` with ``N`` from the one-row, one-column ``n_docs``.
    """
    if idf == "last_seen":
        idf_col = F.log10(F.col("last_doc_id") / F.col("df"))
    elif idf == "corpus":
        if n_docs is None:
            raise ValueError("idf='corpus' needs n_docs")
        idf_col = F.log10(n_docs.scalar() / F.col("df"))
    else:
        raise ValueError(f"unknown idf mode {idf!r}")
    weights = stats.select("token", idf_col.alias("idf"))
    return (tf.join(weights, "token")
            .select("doc_id", "token", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def postings(feed: DataFrame) -> DataFrame:
    """``doc_id, token, n, doc_tokens`` of a whole feed, materialised once.

    Tokenising is the expensive step and its result feeds both the term
    statistics and the weighted table, so it is checkpointed rather than
    recomputed per branch.
    """
    return cut_lineage(token_counts(distinct_messages(feed), document_ids(document_seconds(feed))))


def tfidf(feed: DataFrame, idf: str = "last_seen") -> DataFrame:
    """The TF-IDF table of a whole feed as it stands after its last document."""
    tf = term_frequency(postings(feed))
    n_docs = document_seconds(feed).agg(F.count_distinct("doc_second").alias("n")) if idf == "corpus" else None
    return weight_terms(tf, term_stats(tf), idf=idf, n_docs=n_docs)
