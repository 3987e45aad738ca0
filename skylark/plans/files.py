"""Jobs that exchange data with other tools as plain text and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.session import job_dir, table_path
from skylark.sources import files, topics
from skylark.sources.tables import MOTION_FEATURES, read_table


def publish_text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents as text files and publish the files line by line on a text topic."""
    out = job_dir(spark, "publish_text_files")
    spark.read.parquet(table_path(base_dir, "documents")).where("text IS NOT NULL").select("text").write.text(out + "/files")
    topics.write_topic(files.line_messages(spark, out + "/files", "text"), out + "/topic")
    return topics.read_file_topic(spark, out + "/topic").select("value")


def load_feature_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the training features as CSV files with a header and load them into a typed table."""
    path = job_dir(spark, "load_feature_csv") + "/csv"
    files.write_feature_csv(read_table(spark, base_dir, "motion_features"), path)
    return files.read_feature_csv(spark, path, MOTION_FEATURES)
