"""Quarantine of input the jobs cannot parse, with where it came from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.parsing import quarantined
from linetally.operators.workbooks import malformed_rows
from linetally.plans.workbooks import flow_rows
from linetally.sources.tables import read_line_table

LINE_TABLES = {
    "score_lines": "score",
    "measure_lines": "measure",
    "int_pair_lines": "int_pair",
    "text_pair_lines": "text_pair",
}


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line of the four line tables and every workbook data
    row that yields no traffic record: source, location, position, raw."""
    parts = [quarantined(read_line_table(spark, data_dir, table), dialect, table)
             for table, dialect in LINE_TABLES.items()]
    parts.append(malformed_rows(flow_rows(spark, data_dir)))
    return reduce(DataFrame.unionByName, parts)


def write_malformed_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store the quarantine as Parquet, one folder per source table."""
    malformed_lines(spark, data_dir).write.mode("errorifexists").partitionBy("source").parquet(out_dir)


# Reference SQL (DuckDB dialect): each dialect's malformed test restated over
# its raw table, and workbook data rows missing from the flow records.
MALFORMED_LINES_SQL = r"""
WITH ws AS (
  SELECT 'score_lines' AS source, file, "offset", line,
         string_split_regex(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[ \t\r\n\f]+') AS t
  FROM score_lines
  UNION ALL
  SELECT 'int_pair_lines', file, "offset", line,
         string_split_regex(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[ \t\r\n\f]+')
  FROM int_pair_lines),
bad_ws AS (
  SELECT source, file, "offset", line FROM ws
  WHERE coalesce(t[1], '') <> '' AND (
        (source = 'score_lines' AND NOT coalesce(regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL, false))
     OR (source = 'int_pair_lines' AND NOT (coalesce(regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS INTEGER) IS NOT NULL, false)
                                            AND (len(t) < 2 OR coalesce(regexp_full_match(t[2], '[+-]?[0-9]+')
                                                                        AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL, false)))))
     OR line IS NULL),
me AS (SELECT file, "offset", line, list_filter(string_split(line, chr(9)), lambda x: x <> '') AS f FROM measure_lines),
bad_me AS (SELECT 'measure_lines' AS source, file, "offset", line FROM me
           WHERE NOT coalesce(regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NOT NULL, false)),
tp AS (SELECT file, "offset", line, string_split(rtrim(line, ' '), ' ') AS t FROM text_pair_lines),
bad_tp AS (SELECT 'text_pair_lines' AS source, file, "offset", line FROM tp
           WHERE NOT coalesce(regexp_full_match(t[2], '[+-]?[0-9]+') AND TRY_CAST(t[2] AS INTEGER) IS NOT NULL, false)),
picked AS (SELECT path, sheet_index, row_index,
                  list_filter(cells, lambda x: x.col = 1)[1] AS tc, list_filter(cells, lambda x: x.col = 3)[1] AS fc
           FROM flow_rows WHERE row_index > 0),
wf AS (SELECT *,
              CASE tc.kind WHEN 'boolean' THEN CAST(tc.flag AS VARCHAR)
                           WHEN 'date' THEN strftime(tc.ts, '%Y/%m/%d %H:%M:%S')
                           WHEN 'number' THEN CAST(tc.number AS VARCHAR)
                           WHEN 'text' THEN tc.text ELSE '' END AS time_text,
              CASE WHEN fc.kind = 'number' AND fc.number = floor(fc.number) THEN TRY_CAST(fc.number AS BIGINT)
                   WHEN fc.kind = 'text' AND regexp_full_match(trim(fc.text, ' '), '[+-]?[0-9]+')
                        THEN TRY_CAST(trim(fc.text, ' ') AS BIGINT) END AS flow
       FROM picked),
bad_wb AS (SELECT 'flow_rows' AS source, path AS file, CAST(sheet_index AS BIGINT) * 4294967296 + row_index AS "offset",
                  CAST(NULL AS VARCHAR) AS line
           FROM wf WHERE tc IS NULL OR length(time_text) < 13 OR flow IS NULL)
SELECT source, file AS location, "offset" AS position, line AS raw FROM bad_ws
UNION ALL SELECT source, file, "offset", line FROM bad_me
UNION ALL SELECT source, file, "offset", line FROM bad_tp
UNION ALL SELECT source, file, "offset", line FROM bad_wb
"""
