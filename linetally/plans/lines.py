"""Jobs over the small line tables: scores, named totals and pairs.

``score_lines`` feed the averages, ``measure_lines`` the value sorts,
``int_pair_lines`` the secondary sorts and ``text_pair_lines`` the distinct
pair sort. Each job parses its lines with the table's dialect and leaves
malformed lines out; ``write_*`` jobs also store them in a quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import stats
from linetally.operators.ordering import sort_within_keys, top_n, with_positions
from linetally.operators.parsing import parsed, quarantined
from linetally.session import scratch_path
from linetally.sources.tables import read_line_table
from linetally.sources.text import read_numbered_lines, write_text


def _parsed(spark: SparkSession, data_dir: str, table: str, dialect: str) -> DataFrame:
    return parsed(read_line_table(spark, data_dir, table), dialect)


def parsed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "score_lines", "score")


def parsed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "measure_lines", "measure")


def parsed_int_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "int_pair_lines", "int_pair")


def parsed_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "text_pair_lines", "text_pair")


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.average_score(parsed_scores(spark, data_dir))


def write_average_scores(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str) -> None:
    """``name<TAB>average`` text output plus the malformed lines as Parquet."""
    lines = read_line_table(spark, data_dir, "score_lines")
    quarantined(lines, "score", "score_lines").write.mode("errorifexists").parquet(quarantine_dir)
    write_text(stats.average_score(parsed(lines, "score")), out_dir)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_summary(parsed_scores(spark, data_dir))


def ranked_average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rank_descending(average_scores(spark, data_dir), "average").select("name", "average", "rank")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.score_quantiles(parsed_scores(spark, data_dir))


def totals_order() -> list:
    """Total descending, then name by code point."""
    return [F.col("total").desc(), F.col("name").asc()]


def totals_by_value_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed total, largest first, ties by name; copies and ties kept."""
    ranked = with_positions(parsed_totals(spark, data_dir), totals_order(), ("file", "offset"))
    return ranked.select("pos", "name", "total")


def _quarantine(spark: SparkSession, data_dir: str, table: str, dialect: str, quarantine_dir: str | None) -> None:
    """Store the malformed lines of a table as Parquet, if a folder for them is given."""
    if quarantine_dir is not None:
        bad = quarantined(read_line_table(spark, data_dir, table), dialect, table)
        bad.write.mode("errorifexists").parquet(quarantine_dir)


def write_totals_by_value_desc(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str | None = None) -> None:
    """Write ``name<TAB>total`` lines; part files in name order hold them largest first."""
    _quarantine(spark, data_dir, "measure_lines", "measure", quarantine_dir)
    write_text(parsed_totals(spark, data_dir).orderBy(*totals_order(), "file", "offset"), out_dir, ["name", "total"])


def top_totals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    head = top_n(parsed_totals(spark, data_dir), n, totals_order(), ["name", "total"])
    return head.select(F.col("pos").cast("bigint"), "name", "total")


def pair_order() -> list:
    return [F.col("first").asc(), F.col("second").asc()]


def int_pairs_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pairs by first then second, numerically, duplicates kept."""
    ranked = with_positions(parsed_int_pairs(spark, data_dir), pair_order(), ("file", "offset"))
    return ranked.select("pos", "first", "second")


def write_int_pairs_secondary_sort(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str | None = None) -> None:
    """Write ``first<TAB>second`` lines in order across part files in name order."""
    _quarantine(spark, data_dir, "int_pair_lines", "int_pair", quarantine_dir)
    write_text(parsed_int_pairs(spark, data_dir).orderBy(*pair_order(), "file", "offset"), out_dir, ["first", "second"])


def int_pairs_partitioned_sort(spark: SparkSession, data_dir: str, num_files: int = 16) -> DataFrame:
    """Pairs laid out in ``num_files`` files, each first value in one file."""
    pairs = parsed_int_pairs(spark, data_dir).select("first", "second")
    return sort_within_keys(pairs, "first", "second", num_files)


def write_int_pairs_partitioned_sort(spark: SparkSession, data_dir: str, out_dir: str,
                                     num_files: int = 16) -> None:
    """Write the layout as ``num_files`` text files of ``first<TAB>second`` lines."""
    laid = int_pairs_partitioned_sort(spark, data_dir, num_files)
    write_text(laid.select("first", "second"), out_dir)


def distinct_text_pairs_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (text, integer) pairs by key code points, then value."""
    pairs = parsed_text_pairs(spark, data_dir).select("first", "second").distinct()
    return with_positions(pairs, pair_order()).select("pos", "first", "second")


def write_distinct_text_pairs_sorted(spark: SparkSession, data_dir: str, out_dir: str, quarantine_dir: str | None = None) -> None:
    """Write distinct pairs, one space between, in order across part files in name order."""
    _quarantine(spark, data_dir, "text_pair_lines", "text_pair", quarantine_dir)
    pairs = parsed_text_pairs(spark, data_dir).select("first", "second").distinct()
    write_text(pairs.orderBy(*pair_order()), out_dir, sep=" ")


SORTED_REPORTS = {
    "totals_by_value_desc": write_totals_by_value_desc,
    "int_pairs_secondary_sort": write_int_pairs_secondary_sort,
    "distinct_text_pairs_sorted": write_distinct_text_pairs_sorted,
}


def write_sorted_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each sorted report to ``out_dir/<report>`` and its malformed lines to ``out_dir/malformed/<report>``.

    Fails if a report's folder exists.
    """
    for report, write in SORTED_REPORTS.items():
        write(spark, data_dir, f"{out_dir}/{report}", f"{out_dir}/malformed/{report}")


def sorted_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sorted reports written to new folders and read back: ``report``, ``pos`` and ``line``."""
    out_dir = scratch_path(spark, "sorted-reports")
    write_sorted_reports(spark, data_dir, out_dir)
    return reduce(DataFrame.unionByName, [
        read_numbered_lines(spark, f"{out_dir}/{report}").select(F.lit(report).alias("report"), "pos", "line")
        for report in SORTED_REPORTS])


def grouped_pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first value, all its second values ascending, duplicates kept.

    Pairs are first counted per (first, second), which combines repeats
    map-side; the per-key buffer then holds distinct values with counts,
    and the output array is expanded from them.
    """
    counted = (parsed_int_pairs(spark, data_dir)
               .groupBy("first", "second").agg(F.count(F.lit(1)).alias("_c")))
    grouped = counted.groupBy("first").agg(
        F.sum("_c").alias("n"),
        F.array_sort(F.collect_list(F.struct("second", "_c"))).alias("_v"))
    seconds = F.flatten(F.transform("_v", lambda v: F.array_repeat(v["second"], v["_c"].cast("int"))))
    return grouped.select("first", F.col("n").cast("bigint").alias("n"), seconds.alias("seconds"))


# Reference SQL (DuckDB dialect) for the jobs above, over the line tables
# registered under their own names.
SCORES_SQL = r"""
scored AS (
  SELECT file, "offset", line,
         string_split_regex(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[ \t\r\n\f]+') AS t
  FROM score_lines),
sc AS (
  SELECT file, "offset", t[1] AS name,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS score,
         t[1] = '' AS blank
  FROM scored),
good AS (SELECT file, "offset", name, score FROM sc WHERE NOT blank AND score IS NOT NULL)
"""

PARSED_SCORES_SQL = "WITH " + SCORES_SQL + "SELECT * FROM good"

AVERAGE_SCORES_SQL = "WITH " + SCORES_SQL + """
SELECT name, CAST(trunc(sum(score)::HUGEINT / count(*)) AS INTEGER) AS average FROM good GROUP BY name"""

SCORE_SUMMARY_SQL = "WITH " + SCORES_SQL + """
SELECT name, count(*) AS scores, min(score) AS low, max(score) AS high, CAST(sum(score) AS BIGINT) AS total,
       CAST(trunc(sum(score)::HUGEINT / count(*)) AS INTEGER) AS average FROM good GROUP BY name"""

RANKED_AVERAGE_SCORES_SQL = "WITH " + SCORES_SQL + """
, a AS (SELECT name, CAST(trunc(sum(score)::HUGEINT / count(*)) AS INTEGER) AS average FROM good GROUP BY name)
SELECT name, average, rank() OVER (ORDER BY average DESC) AS rank FROM a"""

MEASURES_SQL = r"""
fields AS (SELECT file, "offset", list_filter(string_split(line, chr(9)), lambda x: x <> '') AS f FROM measure_lines),
good AS (
  SELECT file, "offset", f[1] AS name,
         CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS total
  FROM fields WHERE len(f) >= 2)
"""

PARSED_TOTALS_SQL = "WITH " + MEASURES_SQL + "SELECT * FROM good WHERE total IS NOT NULL"

TOTALS_BY_VALUE_DESC_SQL = "WITH " + MEASURES_SQL + """
SELECT row_number() OVER (ORDER BY total DESC, name COLLATE "binary", file, "offset") AS pos, name, total
FROM good WHERE total IS NOT NULL"""

TOP_TOTALS_SQL = "WITH " + MEASURES_SQL + """
SELECT row_number() OVER (ORDER BY total DESC, name COLLATE "binary") AS pos, name, total
FROM good WHERE total IS NOT NULL ORDER BY total DESC, name COLLATE "binary" LIMIT 10"""

INT_PAIRS_SQL = r"""
tk AS (
  SELECT file, "offset",
         string_split_regex(regexp_replace(line, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[ \t\r\n\f]+') AS t
  FROM int_pair_lines),
pr AS (
  SELECT file, "offset", t[1] = '' AS blank,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS first,
         CASE WHEN len(t) < 2 THEN 0
              WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS second
  FROM tk),
good AS (SELECT file, "offset", first, second FROM pr WHERE NOT blank AND first IS NOT NULL AND second IS NOT NULL)
"""

PARSED_INT_PAIRS_SQL = "WITH " + INT_PAIRS_SQL + "SELECT * FROM good"

INT_PAIRS_SECONDARY_SORT_SQL = "WITH " + INT_PAIRS_SQL + """
SELECT row_number() OVER (ORDER BY first, second) AS pos, first, second FROM good"""

GROUPED_PAIR_VALUES_SQL = "WITH " + INT_PAIRS_SQL + """
SELECT first, count(*) AS n, list_sort(list(second)) AS seconds FROM good GROUP BY first"""

TEXT_PAIRS_SQL = r"""
tk AS (SELECT file, "offset", string_split(rtrim(line, ' '), ' ') AS t FROM text_pair_lines),
good AS (
  SELECT file, "offset", t[1] AS first,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS INTEGER) END AS second
  FROM tk WHERE len(t) >= 2)
"""

PARSED_TEXT_PAIRS_SQL = "WITH " + TEXT_PAIRS_SQL + "SELECT * FROM good WHERE second IS NOT NULL"

DISTINCT_TEXT_PAIRS_SORTED_SQL = "WITH " + TEXT_PAIRS_SQL + """
, d AS (SELECT DISTINCT first, second FROM good WHERE second IS NOT NULL)
SELECT row_number() OVER (ORDER BY first COLLATE "binary", second) AS pos, first, second FROM d"""

SORTED_REPORT_FILES_SQL = f"""
SELECT 'totals_by_value_desc' AS report, pos, name || chr(9) || total AS line FROM ({TOTALS_BY_VALUE_DESC_SQL})
UNION ALL SELECT 'int_pairs_secondary_sort', pos, first || chr(9) || second FROM ({INT_PAIRS_SECONDARY_SORT_SQL})
UNION ALL SELECT 'distinct_text_pairs_sorted', pos, first || ' ' || second FROM ({DISTINCT_TEXT_PAIRS_SORTED_SQL})"""
