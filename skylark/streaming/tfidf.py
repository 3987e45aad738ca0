"""Running TF-IDF over a line stream, kept as a postings store.

Lines may come in any order and more than once. A micro-batch drops the offsets
that earlier batches landed, then writes three partitions of its own: the landed
offsets, the token counts per document, and the documents it touched. A replayed
batch rewrites the same partitions, and readers only use batches whose documents
are written, which happens last.

Documents are stored by key, not by number: the arrival second, the
micro-batch itself where one batch is one document, or a key that comes with
each line as ``doc_key``. They are numbered in key
order when the table is read, so a late document never shifts stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.functions.text import tokens
from skylark.operators import text as text_ops
from skylark.operators.scan import dense_numbering
from skylark.session import cut_lineage
from skylark.sources.sinks import overwrite_partitions

SCHEMAS = {
    "offsets": "offset bigint, offset_bucket bigint, batch_id bigint",
    "postings": "doc_key bigint, token string, n bigint, batch_id bigint",
    "documents": "doc_key bigint, n_lines bigint, batch_id bigint",
}
OFFSETS_PER_BUCKET = 1 << 20
# What makes up a document: an arrival second, a micro-batch, or the lines with the same ``doc_key``.
DOCUMENTS = ("second", "batch", "given")


class PostingsStore:
    """Folder layout of one store: ``offsets``, ``postings`` and ``documents`` by batch, and snapshots."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _list(self, spark: SparkSession, path: str) -> list[str]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []

    def read(self, spark: SparkSession, part: str) -> DataFrame:
        """All rows of one part, whether their batch is complete or not."""
        if not self._list(spark, self.path(part)):
            return spark.createDataFrame([], SCHEMAS[part])
        return spark.read.schema(SCHEMAS[part]).parquet(self.path(part))

    def read_complete(self, spark: SparkSession, part: str) -> DataFrame:
        """Rows of complete batches: the newest snapshot and the batches after it."""
        upto = max((int(n.split("=")[1]) for n in self._list(spark, self.path("snapshots")) if n.startswith("upto=")), default=-1)
        rows = self.read(spark, part).where(F.col("batch_id") > upto) \
            .join(self.read(spark, "documents").select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")
        if upto < 0:
            return rows
        return spark.read.parquet(f"{self.path('snapshots')}/upto={upto}/{part}").unionByName(rows)

    def compact(self, spark: SparkSession) -> None:
        """Sum up all complete batches in a new snapshot, so that readers open few files."""
        upto = self.read(spark, "documents").agg(F.max("batch_id")).first()[0]
        if upto is None or f"upto={upto}" in self._list(spark, self.path("snapshots")):
            return
        target = f"{self.path('snapshots')}/.upto={upto}"
        self.read_complete(spark, "postings").groupBy("doc_key", "token").agg(F.sum("n").alias("n")).write.parquet(f"{target}/postings")
        self.read_complete(spark, "documents").groupBy("doc_key").agg(F.sum("n_lines").alias("n_lines")).write.parquet(f"{target}/documents")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(path(target), path(target.replace("/.upto", "/upto")))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: PostingsStore, documents: str = "second") -> None:
    """Write the new lines of one micro-batch to ``store``."""
    if documents not in DOCUMENTS:
        raise ValueError(f"unknown document mode {documents!r}")
    number = F.lit(batch_id).cast("long")
    key = {"second": F.unix_seconds(F.date_trunc("second", "arrival_ts")), "batch": number, "given": F.col("doc_key")}[documents]
    lines = batch.where(F.col("value").isNotNull()).select("offset", "value", key.alias("doc_key")).distinct() \
        .withColumn("offset_bucket", F.floor(F.col("offset") / OFFSETS_PER_BUCKET))
    # One value per million offsets of the batch; only those parts of the landed offsets are read.
    buckets = [r[0] for r in lines.select("offset_bucket").distinct().collect()]
    landed = store.read(spark, "offsets").where(F.col("offset_bucket").isin(buckets) & (F.col("batch_id") < batch_id))
    fresh = cut_lineage(lines.join(landed, ["offset_bucket", "offset"], "left_anti").withColumn("batch_id", number))
    overwrite_partitions(fresh.select("offset", "offset_bucket", "batch_id"), store.path("offsets"), ["offset_bucket", "batch_id"])
    counts = fresh.select("doc_key", "batch_id", F.explode(tokens("value")).alias("token")).groupBy("doc_key", "token", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    overwrite_partitions(counts, store.path("postings"), ["batch_id"])
    overwrite_partitions(fresh.groupBy("doc_key", "batch_id").agg(F.count(F.lit(1)).alias("n_lines")), store.path("documents"), ["batch_id"])


def start(spark: SparkSession, lines: DataFrame, store: PostingsStore, checkpoint: str,
          documents: str = "second", every: str | None = None) -> StreamingQuery:
    """Run the store over a stream of ``offset, arrival_ts, value`` rows: over what is there now, or on and on ``every`` so often."""
    writer = lines.select("offset", "arrival_ts", "value", *["doc_key"] if documents == "given" else []).writeStream \
        .foreachBatch(lambda df, number: process_batch(spark, df, number, store, documents)) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def current_tfidf(spark: SparkSession, store: PostingsStore, idf: str = "last_seen") -> DataFrame:
    """The TF-IDF table as of the last complete micro-batch."""
    ids = cut_lineage(dense_numbering(store.read_complete(spark, "documents"), "doc_key", F.floor(F.col("doc_key") / 3600), "doc_id"))
    postings = store.read_complete(spark, "postings").groupBy("doc_key", "token").agg(F.sum("n").alias("n"))
    sizes = postings.groupBy("doc_key").agg(F.sum("n").alias("doc_tokens"))
    tf = text_ops.term_frequency(postings.join(sizes, "doc_key").join(ids, "doc_key").drop("doc_key"))
    n_docs = ids.agg(F.count(F.lit(1)).alias("n")) if idf == "corpus" else None
    return text_ops.weight_terms(tf, text_ops.term_stats(tf), idf=idf, n_docs=n_docs)
