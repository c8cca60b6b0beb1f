"""Jobs on the raw log as it arrives: is it complete, and can it be shared?"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.pseudonyms import pseudonymized_line
from linetally.operators.coverage import file_completeness
from linetally.sources.tables import one_per_key, read_access_lines

KEY_SETTING = "spark.linetally.pseudonymKey"

# Used where no key is given: pseudonyms then agree within this process only.
_PROCESS_KEY = secrets.token_hex(32)


def log_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: how many bytes have not arrived, in how many ranges, and how much was sent again."""
    return file_completeness(read_access_lines(spark, data_dir))


def pseudonymized_access_lines(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The log with pseudonyms for client addresses and user names; every visitor report still works on it.

    The same key gives the same pseudonyms in all files and runs. Without
    ``key`` it is taken from the session setting ``spark.linetally.pseudonymKey``;
    without that too, from one made up at random for this process.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or _PROCESS_KEY
    lines = one_per_key(read_access_lines(spark, data_dir))
    return lines.withColumn("line", pseudonymized_line(F.col("line"), key.encode()))


def write_pseudonymized_access_lines(spark: SparkSession, data_dir: str, out_dir: str, key: str | None = None) -> None:
    """Store the pseudonymized log as a Parquet table; fails if ``out_dir`` exists."""
    pseudonymized_access_lines(spark, data_dir, key).write.mode("errorifexists").parquet(out_dir)


# Reference SQL (DuckDB dialect) over access_lines.
LOG_FILE_COMPLETENESS_SQL = """
WITH l AS (SELECT file, "offset", max("offset" + strlen(line) + 1) AS stop, count(*) AS n, max(received_at) AS r
           FROM access_lines GROUP BY file, "offset"),
g AS (SELECT *, "offset" - coalesce(max(stop) OVER (PARTITION BY file ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING), 0) AS gap FROM l)
SELECT file, count(*) AS lines, CAST(sum(n - 1) AS BIGINT) AS copies, max(stop) AS size,
       CAST(sum(greatest(gap, 0)) AS BIGINT) AS missing_bytes, count(*) FILTER (WHERE gap > 0) AS missing_ranges,
       max(r) AS last_received_at
FROM g GROUP BY file"""
