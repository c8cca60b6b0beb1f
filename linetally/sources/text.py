"""Plain-text sources and sinks.

``read_lines`` and ``read_lines_multi`` turn text files into one row per
line. ``write_text`` writes a keyed report as unquoted, tab-separated lines
and refuses to touch an existing target. ``file_inventory`` lists the data
files under a folder tree without reading their content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.session import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder of files: ``value`` string."""
    return spark.read.text(path)


def read_lines_multi(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Several inputs read as one bag of lines (UNION ALL), in one scan."""
    return spark.read.text(list(paths))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``pos`` and ``line`` of all lines of a folder's text files, numbered from 1.

    Files are read in order of their names, each from top to bottom. A line
    ends at a line feed only. A file that is read in several splits is
    numbered split by split: a line's place in its split, plus the lines of
    all splits before it, of which one row each is gathered.
    """
    split = ["file", "start"]
    lines = materialize(spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row")), "numbered-lines")
    sizes = lines.groupBy(*split).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, split).select((F.col("row") + F.col("shift")).alias("pos"), "line")


def render_line(columns: Sequence[Column | str], sep: str = "\t") -> Column:
    """Fields joined by ``sep``; a NULL field is written as empty text.

    ``concat_ws`` alone would skip NULLs and shift later fields left.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_text(df: DataFrame, path: str, columns: Sequence[str] | None = None, sep: str = "\t",
               partition_by: str | None = None) -> None:
    """Write ``key<sep>value`` lines, unquoted and unescaped.

    Fails, writing nothing, when ``path`` already exists (the writer's
    default error-if-exists mode). With ``partition_by``, each value of that
    column gets its own sub-folder, written by the same job.
    """
    columns = list(columns or [c for c in df.columns if c != partition_by])
    out = df.select(*([F.col(partition_by)] if partition_by else []), render_line(columns, sep).alias("value"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty data file under ``root``, at any depth: path, length.

    The binary-file source lists files on the executors' file system API
    and, with only ``path`` and ``length`` selected, never reads content.
    Names starting with ``_`` or ``.`` and folders are not rows.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length")
            .where(F.col("length") > 0))
