"""Reader for labelled recording files (headerless ``time,x,y,z`` CSV, one file per recording)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_recording_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """``file_path, line_no, line`` for every line of every recording below ``root``.

    Each recording is read whole (recordings are small, one per file), so line
    numbers are exact; files are spread over tasks by the file source. A final
    empty line after the last newline is not a line.
    """
    raw = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
           .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    body = F.regexp_replace("value", r"(\r?\n)$", "")
    lines = raw.select("file_path", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
