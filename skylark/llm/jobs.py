"""Corpus jobs: each takes a session and the folder of the tables and returns its result.

The operators return texts, spans and ids; the jobs add digests of them where a comparison between
runs needs something short.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm import (bpe, divergence, hard_negatives, mixing, near_duplicates, neighbours, personal_data, quality, secrets, sharding, toxicity,
                         warc)
from skylark.llm.batches import read_corpus
from skylark.session import job_dir

SOURCE_WEIGHTS = [3, 1, 2]
SHARDS = 24
TOXIC_FROM = 0.3
BASE_KINDS = ("assign", "access", "hex")
CONTACT_KINDS = ("email", "ip", "card", "phone")


def word_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_sources(read_corpus(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = bpe.encode(read_corpus(spark, sf_dir, "documents"), word_tokenizer(), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(read_corpus(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.apply_rules(read_corpus(spark, sf_dir, "documents")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _listed_spans(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Number of spans of each of ``kinds``, a digest of these, and all spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *chosen: F.filter(spans, lambda s: s["kind"].isin(*chosen))
    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*kinds)), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds credentials, as ``kind:start:end``."""
    return _listed_spans(secrets.scan(read_corpus(spark, sf_dir, "documents").select("doc_id", "text")), "secrets", BASE_KINDS)


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data, as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_corpus(spark, sf_dir, "documents").select("doc_id", "text"))
    return _listed_spans(found, "personal_data", CONTACT_KINDS)


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each of them favours."""
    return divergence.audit_sources(read_corpus(spark, sf_dir, "documents"))


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector of a labelled table of embeddings."""
    return hard_negatives.mine(embeddings, F.col("vec_id") % 100 == 0)


def join_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates and number of similar texts of every document."""
    return near_duplicates.join_similar(read_corpus(spark, sf_dir, "documents"))


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the held-out quarter."""
    return toxicity.train(docs, read_corpus(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, sf_dir))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document; shards are nearly equal in bytes."""
    placed = sharding.assign_shards(read_corpus(spark, sf_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files in a fresh job folder and list what the archives hold."""
    path = job_dir(spark, "page_archives")
    warc.write_archives(read_corpus(spark, sf_dir, "pages"), path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
