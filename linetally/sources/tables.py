"""Reading the input tables and de-duplicating re-sent records.

Every input is a Parquet table named after its content (``access_lines``,
``score_lines`` ...) inside one data folder given by the caller. Schemas are
fixed: a reader selects exactly the columns a job needs, so Parquet reads
only those columns and receives the job's filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("file", "offset", "line")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines", ("file", "offset", "received_at", "line"))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw line table: ``file``, ``offset`` and ``line``."""
    return read_table(spark, data_dir, name, LINE_COLUMNS)


def one_per_key(df: DataFrame, keys: tuple[str, ...] = ("file", "offset")) -> DataFrame:
    """Keep one row per key where rows sharing the key are identical copies.

    Call it after filtering and projecting: copies agree on every column, so
    ``distinct`` over the narrow projection is equivalent to de-duplicating
    the raw lines, and only the surviving narrow rows are shuffled (hash
    partitioned on all columns, with a map-side pre-aggregation that already
    drops copies landing in the same input split).
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"de-duplication keys {missing} are not in the projection {df.columns}")
    return df.distinct()
