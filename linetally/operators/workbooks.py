"""Traffic-workbook operators over decoded sheet rows.

The input has one row per stored sheet row (``path``, ``sheet_index``,
``row_index``, ``cells``); row 0 of every sheet is its header. Traffic
records take the time from column 1 and the traffic from column 3, found by
column index, so a missing cell never shifts later values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions import cells as c
from linetally.operators.joins import checked_broadcast
from linetally.operators.stats import exact_medians

ROW_KEY = ["path", "sheet_index", "row_index"]


def data_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("row_index") > 0)


def records(rows: DataFrame) -> DataFrame:
    """Data rows numbered from 0 across each file's sheets (``record_index``).

    A row's number is the count of data rows in earlier sheets of its file
    plus its rank inside its own sheet. The rank window covers one sheet,
    whose size the file format caps (65,536 rows), and the per-sheet counts
    are one row per sheet, so no task holds a whole large file.
    """
    data = data_rows(rows)
    per_sheet = data.groupBy("path", "sheet_index").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("path").orderBy("sheet_index").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_sheet.select("path", "sheet_index",
                              F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    in_sheet = F.row_number().over(Window.partitionBy("path", "sheet_index").orderBy("row_index")) - 1
    return (data.join(starts, ["path", "sheet_index"])
            .select(*ROW_KEY, (F.col("_start") + in_sheet).cast("bigint").alias("record_index"), "cells"))


def lines(rows: DataFrame) -> DataFrame:
    """Data rows rendered as tab-joined text, stored cells only."""
    return data_rows(rows).select(*ROW_KEY, c.row_line(F.col("cells")).alias("line"))


def with_flow_fields(rows: DataFrame) -> DataFrame:
    """Data rows with ``hour`` (text) and ``flow`` (bigint), NULL when unreadable."""
    return data_rows(rows).select(*ROW_KEY, "cells",
                                  c.hour_text(c.cell_at(F.col("cells"), 1)).alias("hour"),
                                  c.whole_number(c.cell_at(F.col("cells"), 3)).alias("flow"))


def flow_records(rows: DataFrame) -> DataFrame:
    """(path, sheet_index, row_index, hour, flow) of rows yielding both values."""
    return (with_flow_fields(rows).where(F.col("hour").isNotNull() & F.col("flow").isNotNull())
            .select(*ROW_KEY, "hour", "flow"))


def flow_by_hour(recs: DataFrame) -> DataFrame:
    return recs.groupBy("hour").agg(F.sum("flow").alias("flow"))


def malformed_rows(rows: DataFrame) -> DataFrame:
    """Data rows that yield no traffic record, as quarantine entries."""
    bad = with_flow_fields(rows).where(F.col("hour").isNull() | F.col("flow").isNull())
    return bad.select(F.lit("flow_rows").alias("source"), F.col("path").alias("location"),
                      (F.col("sheet_index").cast("bigint") * F.lit(1 << 32) + F.col("row_index")).alias("position"),
                      F.lit(None).cast("string").alias("raw"))


def daily_hourly_flow(rows: DataFrame) -> DataFrame:
    """Traffic per calendar day and hour of day, full timestamps only."""
    timed = data_rows(rows).select(c.timestamp_of(c.cell_at(F.col("cells"), 1)).alias("ts"),
                                   c.whole_number(c.cell_at(F.col("cells"), 3)).alias("flow"))
    timed = timed.where(F.col("ts").isNotNull() & F.col("flow").isNotNull())
    return (timed.groupBy(F.col("ts").cast("date").alias("day"),
                          F.format_string("%02d", F.hour("ts")).alias("hour"))
            .agg(F.sum("flow").alias("flow")))


def file_totals(rows: DataFrame) -> DataFrame:
    """Per file: sheets, data rows, rows yielding traffic and their total."""
    fields = rows.select("path", "sheet_index", "row_index",
                         c.hour_text(c.cell_at(F.col("cells"), 1)).alias("hour"),
                         c.whole_number(c.cell_at(F.col("cells"), 3)).alias("flow"))
    is_data = F.col("row_index") > 0
    good = is_data & F.col("hour").isNotNull() & F.col("flow").isNotNull()
    return fields.groupBy("path").agg(
        F.count_distinct("sheet_index").cast("int").alias("sheets"),
        F.count(F.when(is_data, True)).alias("data_rows"),
        F.count(F.when(good, True)).alias("good_rows"),
        F.coalesce(F.sum(F.when(good, F.col("flow"))), F.lit(0)).cast("bigint").alias("flow"))


def peak_hour(recs: DataFrame) -> DataFrame:
    """Per file, the hour with the most traffic, ties to the smallest hour."""
    per_hour = recs.groupBy("path", "hour").agg(F.sum("flow").alias("flow"))
    w = Window.partitionBy("path").orderBy(F.col("flow").desc(), F.col("hour").asc())
    return per_hour.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("path", "hour", "flow")


def with_typical_flow(recs: DataFrame, limit: int = 100) -> DataFrame:
    """Records with ``median_flow``, their file's exact median, and ``outlier``: flow above ``limit`` times it.

    Files with a median of 0 or less have no outliers. The comparison is in
    whole numbers, so huge flows don't round.
    """
    wide = "decimal(38,0)"
    medians = exact_medians(recs, "path", "flow").select(
        "path", (F.col("low").cast(wide) + F.col("high").cast(wide)).cast(wide).alias("_twice"))
    return (recs.join(checked_broadcast(medians), "path")
            .withColumn("outlier", (F.col("_twice") > 0) & (F.col("flow").cast("decimal(20,0)") * 2 > F.col("_twice") * limit))
            .withColumn("median_flow", F.col("_twice").cast("double") / 2).drop("_twice"))
