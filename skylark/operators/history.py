"""TF-IDF weights as they stood after every document.

A document's row keeps the weight that its tokens had when it came in, so later documents change no row. The
weight of a token at any time is that of its latest row up to then; the table therefore holds every earlier state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators.scan import running_total

DOCS_PER_RANGE = 1 << 16
SCHEMA = "doc_id bigint, token string, tf double, df bigint, idf double, tfidf double, doc_range bigint"


def running_weights(tf: DataFrame, docs_per_range: int = DOCS_PER_RANGE) -> DataFrame:
    """``doc_id, token, tf, df, idf, tfidf`` from ``doc_id, token, tf``.

    ``df`` counts the documents up to this one that hold the token. Very common tokens are counted in ranges of
    documents, so no task has to see all documents that hold one.
    """
    ranged = tf.withColumn("doc_range", F.floor(F.col("doc_id") / docs_per_range))
    idf = F.log10(F.col("doc_id") / F.col("df"))
    return running_total(ranged, ["token"], ["doc_id"], "doc_range", F.lit(1), "df") \
        .select("doc_id", "token", "tf", F.col("df").cast("bigint").alias("df"), idf.alias("idf"), (F.col("tf") * idf).alias("tfidf"), "doc_range")


def write_history(weights: DataFrame, path: str) -> None:
    """Store the weights by range of documents, so that a look at an early state reads little."""
    weights.write.partitionBy("doc_range").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).drop("doc_range")


def table_after(spark: SparkSession, path: str, doc_id: int, docs_per_range: int = DOCS_PER_RANGE) -> DataFrame:
    """The whole TF-IDF table, ``doc_id, token, tf, idf, tfidf``, as it stood after document ``doc_id``."""
    rows = spark.read.schema(SCHEMA).parquet(path).where((F.col("doc_range") <= doc_id // docs_per_range) & (F.col("doc_id") <= doc_id))
    latest = rows.groupBy("token").agg(F.max_by("idf", "doc_id").alias("idf"))
    return rows.select("doc_id", "token", "tf").join(latest, "token").select("doc_id", "token", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))
