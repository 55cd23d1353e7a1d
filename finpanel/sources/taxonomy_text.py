"""Read industry taxonomy text files into a (file_name, line_no, line) table.

Each file is read whole (taxonomy files are small: one line per code range,
and codes have four digits) and split into numbered lines on the executors,
so many files are read in parallel.  The same table can also come ready-made
from any other source; `finpanel.operators.taxonomy.parse_ranges` accepts both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_taxonomy_text(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row per line of each text file: file_name (base name), line_no (1-based), line.

    Lines keep any trailing carriage return; the parser removes it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.text(paths, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("value"),
    )
    lines = files.select(
        "file_name",
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
    )
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )
