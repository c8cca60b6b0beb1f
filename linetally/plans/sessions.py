"""Session jobs over the access log: sessions, landing pages, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import sessions as se
from linetally.plans.weblog import parsed_lines
from linetally.plans.weblog import LOG_RECORDS_SQL
from linetally.sources.tables import one_per_key


def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with a readable instant, once per (file, offset)."""
    parsed = parsed_lines(spark, data_dir)
    return one_per_key(parsed.where(F.col("valid") & F.col("instant").isNotNull())
                       .select("file", "offset", "remote_addr", "instant", "request"))


def annotated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.sessionize(session_events(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.sessions(annotated_sessions(spark, data_dir))


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.landing_pages(annotated_sessions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.transitions(annotated_sessions(spark, data_dir))


# Reference SQL (DuckDB dialect): one window per address over all its lines,
# the direct statement of the session rule.


SESSION_LINES_SQL = LOG_RECORDS_SQL + r"""
, ev AS (SELECT file, "offset", remote_addr, request, instant FROM rec WHERE valid AND instant IS NOT NULL),
w AS (SELECT *, lag(instant) OVER (PARTITION BY remote_addr ORDER BY instant, file, "offset") AS prev_i,
             lag(request) OVER (PARTITION BY remote_addr ORDER BY instant, file, "offset") AS prev_r FROM ev),
f AS (SELECT *, CASE WHEN prev_i IS NULL OR instant - prev_i > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk FROM w),
g AS (SELECT *, sum(brk) OVER (PARTITION BY remote_addr ORDER BY instant, file, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
"""

VISITOR_SESSIONS_SQL = "WITH " + SESSION_LINES_SQL + """
SELECT remote_addr, min(instant) AS session_start, max(instant) AS session_end, count(*) AS hits,
       count(DISTINCT request) AS pages FROM g GROUP BY remote_addr, sid"""

LANDING_PAGES_SQL = "WITH " + SESSION_LINES_SQL + """
, s AS (SELECT remote_addr, sid, min(instant) AS st FROM g GROUP BY 1, 2),
l AS (SELECT g.remote_addr, g.sid, min(request COLLATE "binary") AS request FROM g JOIN s USING (remote_addr, sid)
      WHERE g.instant = s.st GROUP BY 1, 2)
SELECT request, count(*) AS sessions FROM l GROUP BY request"""

PAGE_TRANSITIONS_SQL = "WITH " + SESSION_LINES_SQL + """
SELECT prev_r AS from_request, request AS to_request, count(*) AS moves FROM g WHERE brk = 0 GROUP BY 1, 2"""
