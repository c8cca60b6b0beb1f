"""Typed tables from raw line tables, with malformed lines set aside.

``parse_lines`` applies a dialect to a ``file, offset, line`` table and keeps
every row with its outcome; ``parsed`` keeps the good ones and
``quarantined`` the malformed ones. All three are narrow projections of one
scan, so a job that needs both (a report and its quarantine) can write them
from the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.dialects import DIALECTS, MALFORMED, OK

DIALECT_COLUMNS = {
    "score": ("name", "score"),
    "measure": ("name", "total"),
    "int_pair": ("first", "second"),
    "text_pair": ("first", "second"),
    "adjacency": ("owner", "friends", "tokens"),
}


def parse_lines(lines: DataFrame, dialect: str, strict: bool = False, **options) -> DataFrame:
    """Every line with its ``outcome`` and the dialect's columns.

    ``options`` go to the dialect (``sep`` for ``measure``). With ``strict``
    the job fails on the first malformed line, naming its file and offset,
    instead of setting it aside.
    """
    exprs = DIALECTS[dialect]("line", **options)
    outcome = exprs["outcome"]
    if strict:
        outcome = F.when(outcome == MALFORMED,
                         F.raise_error(F.concat(F.lit(f"malformed {dialect} line at "), F.col("file"), F.lit(":"),
                                                F.col("offset").cast("string")))).otherwise(outcome)
    return lines.select("file", "offset", "line", outcome.alias("outcome"),
                        *[exprs[c].alias(c) for c in DIALECT_COLUMNS[dialect]])


def parsed(lines: DataFrame, dialect: str, strict: bool = False, **options) -> DataFrame:
    """Rows of the lines that parse: ``file, offset`` and the dialect's columns."""
    cols = [c for c in DIALECT_COLUMNS[dialect] if c != "tokens"]
    return (parse_lines(lines, dialect, strict, **options).where(F.col("outcome") == OK)
            .select("file", "offset", *cols))


def quarantined(lines: DataFrame, dialect: str, source: str) -> DataFrame:
    """Malformed lines as ``source, location, position, raw``."""
    return (parse_lines(lines, dialect).where(F.col("outcome") == MALFORMED)
            .select(F.lit(source).alias("source"), F.col("file").alias("location"),
                    F.col("offset").alias("position"), F.col("line").alias("raw")))
