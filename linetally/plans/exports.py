"""Text exports and folder listings.

Both jobs write into a new folder under the session's checkpoint root (or
a target the caller names) and then read what they wrote back, so the
result reflects the files as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.weblog import HOURLY_HITS_SQL, hourly_hits
from linetally.session import scratch_path
from linetally.sources.tables import read_line_table
from linetally.sources.text import file_inventory as list_files
from linetally.sources.text import read_lines, write_text


def text_report_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write hourly hits as ``hour<TAB>hits`` lines and read the lines back.

    The write fails, leaving the folder untouched, when ``target`` exists.
    """
    target = target or scratch_path(spark, "hourly-hits-report")
    write_text(hourly_hits(spark, data_dir), target)
    return read_lines(spark, target).select(F.col("value").alias("line"))


def file_inventory(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write score lines as text, one sub-folder per source file, then list
    every data file of the tree with its size in bytes."""
    target = target or scratch_path(spark, "score-lines-tree")
    lines = read_line_table(spark, data_dir, "score_lines").select("file", F.col("line").alias("value"))
    lines.write.mode("errorifexists").partitionBy("file").text(target)
    return list_files(spark, target)


# Reference SQL (DuckDB dialect): the hourly report rendered as lines.
TEXT_REPORT_EXPORT_SQL = "SELECT coalesce(hour, '') || chr(9) || CAST(hits AS VARCHAR) AS line FROM (" + \
    HOURLY_HITS_SQL + ")"
