"""Traffic-workbook jobs over the decoded ``flow_rows`` table of a data folder.

The table holds workbooks already decoded into one row per stored sheet row,
so every file is read once however it was split; these jobs number, render,
project and total those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import workbooks as wb
from linetally.plans.weblog import hour_of_day_hits
from linetally.session import materialize
from linetally.sources.tables import read_table
from linetally.sources.text import write_text


def flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_rows", ("path", "sheet_index", "row_index", "cells"))


def workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.records(flow_rows(spark, data_dir))


def workbook_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.lines(flow_rows(spark, data_dir))


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.flow_records(flow_rows(spark, data_dir))


def workbook_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.flow_by_hour(flow_records(spark, data_dir))


def write_workbook_hourly_flow(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """``hour<TAB>flow`` text output plus the rows yielding no record as Parquet."""
    rows = flow_rows(spark, data_dir)
    wb.malformed_rows(rows).write.mode("errorifexists").parquet(quarantine_dir)
    write_text(wb.flow_by_hour(wb.flow_records(rows)), out_dir)


def daily_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.daily_hourly_flow(flow_rows(spark, data_dir))


def workbook_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.file_totals(flow_rows(spark, data_dir))


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return wb.peak_hour(flow_records(spark, data_dir))


def workbook_outlier_rows(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Traffic readings above ``limit`` times their workbook's median."""
    return (wb.with_typical_flow(flow_records(spark, data_dir), limit).where("outlier")
            .select(*wb.ROW_KEY, "flow", "median_flow"))


def write_flow_without_outliers(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str,
                                limit: int = 100) -> None:
    """Store the outliers in a quarantine table and all other records in a clean one; fails if either exists."""
    judged = materialize(wb.with_typical_flow(flow_records(spark, data_dir), limit), "judged-flow")
    judged.where("outlier").select(*wb.ROW_KEY, "flow", "median_flow").write.mode("errorifexists").parquet(quarantine_dir)
    judged.where("not outlier").select(*wb.ROW_KEY, "hour", "flow").write.mode("errorifexists").parquet(out_dir)


def flow_vs_hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook traffic and valid log hits per hour of day, side by side.

    Both sides are already aggregated to one row per hour before the full
    outer join, so the join handles a few dozen rows.
    """
    flow = workbook_hourly_flow(spark, data_dir)
    hits = hour_of_day_hits(spark, data_dir).where(F.col("hour").isNotNull())
    return flow.join(hits, "hour", "full_outer").select("hour", "flow", "hits")


# Reference SQL (DuckDB dialect) over flow_rows. Numbers render as Java's
# double text: plain decimals with at least one fraction digit from 10^-3 up
# to 10^7, scientific notation with 'E' outside.
CELLS_SQL = r"""
rows AS (SELECT path, sheet_index, row_index, cells FROM flow_rows WHERE row_index > 0),
picked AS (SELECT *, list_filter(cells, lambda x: x.col = 1)[1] AS tc, list_filter(cells, lambda x: x.col = 3)[1] AS fc
           FROM rows),
fields AS (
  SELECT *,
         CASE tc.kind WHEN 'boolean' THEN CAST(tc.flag AS VARCHAR)
                      WHEN 'date' THEN strftime(tc.ts, '%Y/%m/%d %H:%M:%S')
                      WHEN 'number' THEN CASE WHEN tc.number = trunc(tc.number) AND abs(tc.number) < 1e7
                                              THEN CAST(CAST(tc.number AS BIGINT) AS VARCHAR) || '.0'
                                              ELSE CAST(tc.number AS VARCHAR) END
                      WHEN 'text' THEN tc.text ELSE '' END AS time_text,
         CASE WHEN fc.kind = 'number' AND fc.number = floor(fc.number) THEN TRY_CAST(fc.number AS BIGINT)
              WHEN fc.kind = 'text' AND regexp_full_match(trim(fc.text, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(fc.text, ' ') AS BIGINT) END AS flow
  FROM picked),
recs AS (SELECT path, sheet_index, row_index, substr(time_text, 12, 2) AS hour, flow FROM fields
         WHERE tc IS NOT NULL AND length(time_text) >= 13 AND flow IS NOT NULL)
"""

FLOW_RECORDS_SQL = "WITH " + CELLS_SQL + "SELECT * FROM recs"

WORKBOOK_HOURLY_FLOW_SQL = "WITH " + CELLS_SQL + "SELECT hour, CAST(sum(flow) AS BIGINT) AS flow FROM recs GROUP BY hour"

WORKBOOK_RECORDS_SQL = """
SELECT path, sheet_index, row_index,
       row_number() OVER (PARTITION BY path ORDER BY sheet_index, row_index) - 1 AS record_index, cells
FROM flow_rows WHERE row_index > 0"""

WORKBOOK_FLOW_TOTALS_SQL = "WITH " + CELLS_SQL + """
, per AS (SELECT path, count(DISTINCT sheet_index) AS sheets FROM flow_rows GROUP BY path),
d AS (SELECT path, count(*) AS data_rows FROM rows GROUP BY path),
g AS (SELECT path, count(*) AS good_rows, sum(flow) AS flow FROM recs GROUP BY path)
SELECT per.path, CAST(sheets AS INTEGER) AS sheets, coalesce(data_rows, 0) AS data_rows,
       coalesce(good_rows, 0) AS good_rows, CAST(coalesce(flow, 0) AS BIGINT) AS flow
FROM per LEFT JOIN d USING (path) LEFT JOIN g USING (path)"""

STATION_PEAK_HOUR_SQL = "WITH " + CELLS_SQL + """
, ph AS (SELECT path, hour, CAST(sum(flow) AS BIGINT) AS flow FROM recs GROUP BY path, hour)
SELECT path, hour, flow FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY flow DESC, hour COLLATE "binary") AS r FROM ph) WHERE r = 1"""

DAILY_HOURLY_FLOW_SQL = "WITH " + CELLS_SQL + """
, timed AS (
  SELECT CASE WHEN tc.kind = 'date' THEN tc.ts
              WHEN tc.kind = 'text' AND regexp_full_match(tc.text, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(tc.text, '%Y/%m/%d %H:%M:%S') END AS ts, flow
  FROM fields)
SELECT CAST(ts AS DATE) AS day, strftime(ts, '%H') AS hour, CAST(sum(flow) AS BIGINT) AS flow
FROM timed WHERE ts IS NOT NULL AND flow IS NOT NULL GROUP BY 1, 2"""

WORKBOOK_OUTLIER_ROWS_SQL = "WITH " + CELLS_SQL + """
, m AS (SELECT path, median(flow) AS median_flow FROM recs GROUP BY path)
SELECT path, sheet_index, row_index, flow, median_flow FROM recs JOIN m USING (path)
WHERE median_flow > 0 AND flow > 100 * median_flow"""
