"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage gets all documents that the one before it kept and returns a table with the columns of
``documents``; the last returns token ids. Between stages the table is written and read again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm import bpe, jobs, mixing, near_duplicates, secrets, toxicity
from skylark.llm.batches import read_corpus
from skylark.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, docs, sf_dir))
    return scored.where(F.col("score") < jobs.TOXIC_FROM).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by their place in the files that ``docs``
    is read from. Rows without an id come last in their group.
    """
    row = F.struct(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("id"), F.xxhash64("_metadata.file_path").alias("file"),
                   F.col("_metadata.row_index").alias("at"))
    rows = docs.withColumn("_row", row)
    classes = near_duplicates.join_similar(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows."""
    found = secrets.scan(docs).withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for: not at all, once or twice.

    The mix decides by source and id, so both lead back to the rows. The text stands in for a missing id.
    """
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    mixed = mixing.mix_sources(keyed.select(F.col("_key").alias("doc_id"), "source", "text"), jobs.SOURCE_WEIGHTS).where("repeats > 0") \
        .select(F.col("doc_id").alias("_taken"), F.col("source").alias("_of"), "repeats").distinct()
    repeated = keyed.join(mixed, (F.col("_key") == F.col("_taken")) & F.col("source").eqNullSafe(F.col("_of")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text in the mix."""
    return bpe.encode(docs, jobs.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in a fresh job folder."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
