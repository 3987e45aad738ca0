"""Jobs over the text feed: documents, tokens, term statistics and TF-IDF tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.text import tokens
from skylark.operators import history
from skylark.operators import text as ops
from skylark.operators.heavy import heavy_tokens
from skylark.operators.scan import top_k
from skylark.operators.search import search
from skylark.session import job_dir, table_path
from skylark.sources.sinks import materialize
from skylark.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_messages(read_table(spark, base_dir, "text_feed"))


def number_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense document ids for the arrival seconds that hold at least one message."""
    return ops.number_documents(_messages(spark, base_dir))


def assemble_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's lines joined in offset order with single spaces."""
    messages = _messages(spark, base_dir)
    return ops.assemble_documents(messages, ops.document_ids(messages))


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each token per document, with the document's token total."""
    messages = _messages(spark, base_dir)
    return ops.token_counts(messages, ops.document_ids(messages))


def _tf(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = _messages(spark, base_dir)
    return ops.term_frequency(ops.token_counts(messages, ops.document_ids(messages)))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequency of every token in every document."""
    return _tf(spark, base_dir)


def term_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token: number of documents, first and last document holding it."""
    return ops.term_stats(_tf(spark, base_dir))


def tfidf_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The TF-IDF table after the last document, with last-seen IDF; written as Parquet."""
    table = ops.tfidf(read_table(spark, base_dir, "text_feed"), idf="last_seen")
    return materialize(table, job_dir(spark, "tfidf_snapshot") + "/tfidf")


def tfidf_corpus_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The TF-IDF table with textbook IDF ``log10(N / df)`` over all documents."""
    return ops.tfidf(read_table(spark, base_dir, "text_feed"), idf="corpus")


def corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, empty documents, token occurrences, distinct terms and messages."""
    said = _messages(spark, base_dir).select("doc_second", tokens("value").alias("tokens"))
    per_document = said.groupBy("doc_second").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("tokens")).alias("n_tokens"))
    totals = per_document.agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("n_tokens") == 0).alias("n_empty_docs"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_messages"))
    terms = said.select(F.explode("tokens").alias("token")).distinct().agg(F.count(F.lit(1)).alias("n_terms"))
    return totals.join(F.broadcast(terms)).select("n_docs", "n_empty_docs", "n_tokens", "n_terms", "n_messages")


def top_terms_per_document(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-weighted tokens of each document (ties by token, code point order)."""
    table = ops.tfidf(read_table(spark, base_dir, "text_feed"), idf="last_seen")
    ranked = top_k(table, ["doc_id"], [F.desc("tfidf"), F.asc("token")], k,
                   salt=F.pmod(F.xxhash64("token"), F.lit(32)))
    return ranked.select("doc_id", "rank", "token", "tfidf")


def approx_heavy_tokens(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    """Tokens held by at least ``phi`` of all documents, with their document frequency, in bounded memory."""
    return heavy_tokens(_messages(spark, base_dir), phi)


def tfidf_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weights of every document as they stood right after it, written as a table that holds every earlier state."""
    postings = ops.postings(read_table(spark, base_dir, "text_feed"))
    path = job_dir(spark, "tfidf_history") + "/history"
    history.write_history(history.running_weights(ops.term_frequency(postings)), path)
    return history.read_history(spark, path)


def search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten stored documents most similar to each search passage by TF-IDF."""
    table = lambda name: spark.read.parquet(table_path(base_dir, name))
    return search(table("documents").select("doc_id", "text"), table("benchmark").select("item_id", "text"))
