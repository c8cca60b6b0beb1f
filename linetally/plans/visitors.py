"""Reports on what visitors look at, look for, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.urls import parameter, path_only, percent_decoded
from linetally.operators import weblog as wl
from linetally.operators.similarity import related_items
from linetally.plans.weblog import LOG_RECORDS_SQL, parsed_lines
from linetally.sources.tables import one_per_key


def related_pages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For 'see also' links: the ``k`` pages whose visitors overlap most with those of each page."""
    visits = parsed_lines(spark, data_dir, with_time=False).where("valid").select(
        path_only("request").alias("page"), "remote_addr")
    return related_items(visits, "page", "remote_addr", k).select(
        F.col("item").alias("page"), "pos", F.col("related").alias("related_page"), "shared", "score")


def site_search_terms(spark: SparkSession, data_dir: str, path: str = "/search", name: str = "q") -> DataFrame:
    """What visitors search for on the site; differently encoded spellings of a term count together.

    Terms that can't be decoded and empty ones are left out.
    """
    term = F.trim(F.lower(percent_decoded(parameter(F.col("request"), name))))
    searches = (parsed_lines(spark, data_dir, with_time=False)
                .where(F.col("valid") & F.col("request").startswith(f"{path}?"))
                .select("file", "offset", "remote_addr", term.alias("term")).where("term <> ''"))
    return one_per_key(searches).groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("remote_addr").alias("visitors"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visitors first seen in a week come back in each later week.

    Lines collapse to one row per address and week before anything is
    gathered, so a visitor's weeks fit one row however busy it is.
    """
    week = F.trunc("day", "week")
    weeks = (parsed_lines(spark, data_dir).where(F.col("valid") & F.col("day").isNotNull())
             .groupBy("remote_addr").agg(F.collect_set(week).alias("weeks")))
    seen = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = F.date_diff("week", "first_week") / 7
    counted = seen.groupBy("first_week", later.cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_week"))
    return counted.withColumn("share", F.col("visitors") / first)


# Reference SQL (DuckDB dialect) over access_lines.
RELATED_PAGES_SQL = "WITH " + LOG_RECORDS_SQL + """
, v AS (SELECT DISTINCT split_part(request, '?', 1) AS page, remote_addr FROM rec WHERE valid),
n AS (SELECT page, count(*) AS visitors FROM v GROUP BY page),
p AS (SELECT a.page, b.page AS related_page, count(*) AS shared
      FROM v a JOIN v b ON a.remote_addr = b.remote_addr AND a.page <> b.page GROUP BY 1, 2),
s AS (SELECT p.*, CAST(shared * shared AS DOUBLE) / (na.visitors * nb.visitors) AS score
      FROM p JOIN n na ON na.page = p.page JOIN n nb ON nb.page = related_page),
r AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY score DESC, related_page COLLATE "binary") AS pos FROM s)
SELECT page, CAST(pos AS INTEGER) AS pos, related_page, shared, score FROM r WHERE pos <= 5"""

SITE_SEARCH_TERMS_SQL = "WITH " + LOG_RECORDS_SQL + """
, q AS (SELECT remote_addr, list_filter(string_split(substr(request, 9), '&'), lambda p: p = 'q' OR p LIKE 'q=%')[1] AS own
        FROM rec WHERE valid AND request LIKE '/search?%'),
t AS (SELECT remote_addr, trim(lower(TRY(url_decode(replace(substr(own, 3), '+', ' ')))), ' ') AS term
      FROM q WHERE NOT regexp_matches(regexp_replace(own, '%[0-9A-Fa-f]{2}', '', 'g'), '%'))
SELECT term, count(*) AS searches, count(DISTINCT remote_addr) AS visitors FROM t WHERE term <> '' GROUP BY term"""

VISITOR_RETENTION_SQL = "WITH " + LOG_RECORDS_SQL + """
, w AS (SELECT DISTINCT remote_addr, CAST(date_trunc('week', day) AS DATE) AS week FROM rec WHERE valid AND day IS NOT NULL),
f AS (SELECT remote_addr, min(week) AS first_week FROM w GROUP BY remote_addr),
c AS (SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS visitors
      FROM w JOIN f USING (remote_addr) GROUP BY 1, 2)
SELECT first_week, weeks_later, visitors,
       visitors / CAST(first(visitors) OVER (PARTITION BY first_week ORDER BY weeks_later) AS DOUBLE) AS share FROM c"""
