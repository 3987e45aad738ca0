"""Plain files: text read line by line, and the feature table as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.sources.sinks import EXACT_CSV
from skylark.sources.tables import MOTION_FEATURES


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, line_no, value``: one row per line of every text file, blank lines included.

    A line ends at a line feed, a carriage return or both. Large files are split over tasks: lines are
    numbered within each split and then moved on by the lines of the splits before it. As usual, a byte
    order mark at the start of a file is not text.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_split"), "value",
        F.monotonically_increasing_id().alias("_at"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n")) \
        .select("file_path", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("file_path", "_split").orderBy("_at"))
    return lines.withColumn("_local", local).join(splits, ["file_path", "_split"]) \
        .select("file_path", (F.col("_before") + F.col("_local")).alias("line_no"), "value")


def line_messages(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """``topic, value``: every line of the text files as a message that ends in one line feed."""
    return spark.read.text(path).select(F.lit(topic).alias("topic"), F.concat("value", F.lit("\n")).alias("value"))


FEATURE_CSV = T.StructType([f for f in MOTION_FEATURES.fields if f.name != "window_id"])
# Read in place of a quoted empty field, which Spark would otherwise take for a missing value. Unicode
# reserves this character for use inside programs, so no text holds it.
EMPTY_TEXT = "\uffff"


def write_feature_csv(features: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a feature table as CSV files with a header; a missing value is an empty field, an empty text ``""``."""
    features.write.options(header=True, maxRecordsPerFile=rows_per_file, **EXACT_CSV).csv(path)


def read_feature_csv(spark: SparkSession, path: str, schema: T.StructType = FEATURE_CSV) -> DataFrame:
    """A feature table stored as CSV with a header, with every value as it was written.

    Texts may hold line breaks, so a file is read by one task.
    """
    table = spark.read.schema(schema).options(header=True, multiLine=True, emptyValue=EMPTY_TEXT, **EXACT_CSV).csv(path)
    return table.withColumns({f.name: F.when(F.col(f.name) == EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name))
                              for f in schema.fields if isinstance(f.dataType, T.StringType)})
