"""Web-log reports over the raw ``access_lines`` table of a data folder.

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame; nothing runs until the caller acts on
it. ``write_*`` functions run a report and store it as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import weblog as wl
from linetally.operators.joins import checked_broadcast
from linetally.operators.ordering import top_n
from linetally.sources.tables import one_per_key, read_access_lines, read_table
from linetally.sources.text import write_text


def parsed_lines(spark: SparkSession, data_dir: str, with_time: bool = True) -> DataFrame:
    """Parsed access lines; ``with_time=False`` skips reading the times for
    reports that group on no time."""
    return wl.parse_access_log(read_access_lines(spark, data_dir).select("file", "offset", "line"),
                               with_time=with_time)


def tracked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_pages", ("page",))


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log table, one row per distinct line, invalid lines flagged."""
    return wl.access_log_table(parsed_lines(spark, data_dir))


def deduplicated_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with re-sent copies removed, one row per (file, offset)."""
    return one_per_key(read_access_lines(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.valid_requests(parsed_lines(spark, data_dir, with_time=False))


def tracked_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = wl.tracked_views(parsed_lines(spark, data_dir, with_time=False), tracked_pages(spark, data_dir), ())
    return wl.page_views(views)


def tracked_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    views = wl.tracked_views(parsed_lines(spark, data_dir, with_time=False), tracked_pages(spark, data_dir))
    return wl.page_visitors(views)


def hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.hits_by(parsed_lines(spark, data_dir), "hour")


def user_agent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.hits_by(parsed_lines(spark, data_dir, with_time=False), "http_user_agent", "agent")


def referer_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.hits_by(parsed_lines(spark, data_dir, with_time=False), "http_referer", "referer")


def referer_domain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.hits_by(parsed_lines(spark, data_dir, with_time=False), "referer_domain", "domain")


def hour_of_day_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.hits_by(parsed_lines(spark, data_dir), "hour_of_day", "hour")


def log_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.kpi_report(parsed_lines(spark, data_dir), tracked_pages(spark, data_dir))


def write_log_kpi_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Run the five reports from one read and write each to ``out_dir/report=<name>``."""
    write_text(log_kpi_report(spark, data_dir), out_dir, ["item", "value"], partition_by="report")


def write_report(report: DataFrame, out_dir: str) -> None:
    """Write a two-column report as ``key<TAB>value`` lines; fails if ``out_dir`` exists."""
    write_text(report, out_dir)


def daily_tracked_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = wl.tracked_views(parsed_lines(spark, data_dir), tracked_pages(spark, data_dir), ("day",))
    return wl.count_by(views, ["day", "page"], "views")


def hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = wl.valid_requests(parsed_lines(spark, data_dir), ("hour", "remote_addr"))
    return valid.groupBy("hour").agg(F.count(F.lit(1)).alias("hits"),
                                     F.count_distinct("remote_addr").alias("visitors"))


def top_pages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    hits = wl.hits_by(parsed_lines(spark, data_dir, with_time=False), "request")
    return top_n(hits, n, [F.col("hits").desc(), F.col("request").asc()], ["request", "hits"])


def top_referer_domains(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    hits = wl.hits_by(parsed_lines(spark, data_dir, with_time=False), "referer_domain", "domain")
    return top_n(hits, n, [F.col("hits").desc(), F.col("domain").asc()], ["domain", "hits"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = one_per_key(parsed_lines(spark, data_dir, with_time=False).where("complete").select("file", "offset", "status"))
    return wl.count_by(lines, "status", "lines")


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = one_per_key(parsed_lines(spark, data_dir)
                        .where(F.col("complete") & F.col("status").isNotNull())
                        .select("file", "offset", "hour", "status"))
    return (lines.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") >= 400, True)).alias("errors"))
            .withColumn("error_rate", F.col("errors").cast("double") / F.col("requests")))


def bytes_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = wl.valid_requests(parsed_lines(spark, data_dir, with_time=False), ("request", "body_bytes_sent"))
    return valid.groupBy("request").agg(F.count(F.lit(1)).alias("hits"),
                                        F.count("body_bytes_sent").alias("bytes_known"),
                                        F.sum("body_bytes_sent").alias("bytes"))


def referer_page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    views = wl.tracked_views(parsed_lines(spark, data_dir, with_time=False), tracked_pages(spark, data_dir),
                             (F.col("referer_domain").alias("domain"),))
    return wl.count_by(views, ["domain", "page"], "hits")


def new_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per day and those seen for the first time.

    Lines collapse to distinct (address, day) first, so the first-day step
    works on one row per address and day, never on raw lines.
    """
    seen = (wl.valid_requests(parsed_lines(spark, data_dir), ("remote_addr", "day"))
            .where(F.col("day").isNotNull())
            .select("remote_addr", "day").distinct())
    first = seen.groupBy("remote_addr").agg(F.min("day").alias("first_day"))
    per_day = seen.groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))
    new = first.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_visitors"))
    return (per_day.join(new, "day", "left")
            .select("day", "visitors", F.coalesce("new_visitors", F.lit(0)).cast("bigint").alias("new_visitors")))


def client_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per reviewed address; should an address carry two, robot wins."""
    return (read_table(spark, data_dir, "client_labels", ("remote_addr", "is_robot"))
            .groupBy("remote_addr").agg(F.max("is_robot").alias("is_robot")))


def labeled_client_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid requests split by the reviewed label of their client.

    The label table is joined after the lines collapse to (day, address)
    counts, so the join sees one row per address and day.
    """
    valid = (wl.valid_requests(parsed_lines(spark, data_dir), ("remote_addr", "day"))
             .where(F.col("day").isNotNull()))
    per_addr = valid.groupBy("day", "remote_addr").agg(F.count(F.lit(1)).alias("hits"))
    labels = checked_broadcast(client_labels(spark, data_dir))
    labeled = per_addr.join(labels, "remote_addr", "left").select(
        "day", "remote_addr", "hits",
        F.when(F.col("is_robot"), "robot").when(~F.col("is_robot"), "human").otherwise("unlabeled").alias("label"))
    return labeled.groupBy("day", "label").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("addresses"))


def human_tracked_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = wl.tracked_views(parsed_lines(spark, data_dir, with_time=False), tracked_pages(spark, data_dir))
    robots = checked_broadcast(client_labels(spark, data_dir).where("is_robot").select("remote_addr").distinct())
    human = views.join(robots, "remote_addr", "left_anti")
    return human.groupBy("page").agg(F.count(F.lit(1)).alias("views"),
                                     F.count_distinct("remote_addr").alias("visitors"))


def hourly_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the valid lines of every hour, drawn independently.

    Each distinct line is kept when a hash of (seed, file, offset) falls
    below the fraction, so the draw is the same whatever the partitioning,
    copies of a line agree, and the same seed gives the same rows.
    """
    parsed = parsed_lines(spark, data_dir).where("valid")
    u = (F.xxhash64(F.lit(seed), "file", "offset").bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    return one_per_key(parsed.where(u < fraction).select("file", "offset", "hour", "line"))



# Reference SQL (DuckDB dialect) stating what the reports return, over the
# input tables registered as views under their own names. Tests compare the
# Spark jobs with them. The time is read with strptime here, not assembled
# from parts as the jobs do, so the two derivations check each other.
LOG_RECORDS_SQL = r"""
lines AS (SELECT DISTINCT file, "offset", line FROM access_lines),
tok AS (SELECT file, "offset", line, string_split(rtrim(line, ' '), ' ') AS t FROM lines),
rec0 AS (
  SELECT file, "offset", line, len(t) >= 12 AS complete,
         CASE WHEN len(t) >= 12 THEN t[1] END AS remote_addr,
         CASE WHEN len(t) >= 12 THEN t[2] END AS remote_user,
         CASE WHEN len(t) >= 12 THEN substr(t[4], 2) END AS time_local,
         CASE WHEN len(t) >= 12 THEN t[5] END AS zone,
         CASE WHEN len(t) >= 12 THEN t[7] END AS request,
         CASE WHEN len(t) >= 12 AND regexp_full_match(t[9], '[+-]?[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS status,
         CASE WHEN len(t) >= 12 AND regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS body_bytes_sent,
         CASE WHEN len(t) >= 12 THEN t[11] END AS http_referer,
         CASE WHEN len(t) > 12 THEN t[12] || ' ' || t[13] WHEN len(t) = 12 THEN t[12] END AS http_user_agent
  FROM tok),
rec1 AS (
  SELECT *, complete AND coalesce(status < 400, false) AS valid,
         CASE WHEN regexp_full_match(time_local, '[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') END AS event_time,
         replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') AS stripped
  FROM rec0),
rec AS (
  SELECT *, strftime(event_time, '%Y%m%d%H') AS hour, CAST(event_time AS DATE) AS day,
         CASE WHEN length(http_referer) < 8 THEN http_referer
              WHEN strpos(stripped, '/') > 1 THEN substr(stripped, 1, strpos(stripped, '/') - 1)
              ELSE stripped END AS referer_domain,
         strftime(event_time, '%H') AS hour_of_day,
         CASE WHEN regexp_full_match(zone, '[+-][0-9]{4}\]') THEN
              event_time - to_seconds((CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                                      * (CAST(zone[2:3] AS INTEGER) * 3600 + CAST(zone[4:5] AS INTEGER) * 60)) END AS instant
  FROM rec1)
"""

TRACKED_PAGE_VIEWS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT request AS page, count(*) AS views FROM rec
WHERE valid AND request IN (SELECT page FROM tracked_pages) GROUP BY request
"""

TRACKED_PAGE_VISITORS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT request AS page, count(DISTINCT remote_addr) AS visitors FROM rec
WHERE valid AND request IN (SELECT page FROM tracked_pages) GROUP BY request
"""

HOURLY_HITS_SQL = "WITH " + LOG_RECORDS_SQL + "SELECT hour, count(*) AS hits FROM rec WHERE valid GROUP BY hour"

USER_AGENT_HITS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT http_user_agent AS agent, count(*) AS hits FROM rec WHERE valid GROUP BY 1"""

REFERER_HITS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT http_referer AS referer, count(*) AS hits FROM rec WHERE valid GROUP BY 1"""

REFERER_DOMAIN_HITS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT referer_domain AS domain, count(*) AS hits FROM rec WHERE valid GROUP BY 1"""

HOUR_OF_DAY_HITS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT hour_of_day AS hour, count(*) AS hits FROM rec WHERE valid GROUP BY 1"""

PARSED_ACCESS_LOG_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT file, "offset", remote_addr, remote_user, time_local, request, status, body_bytes_sent, http_referer,
       http_user_agent, valid, event_time, hour, referer_domain FROM rec"""

DEDUPLICATED_ACCESS_LINES_SQL = 'SELECT DISTINCT file, "offset", received_at, line FROM access_lines'

VALID_REQUESTS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT file, "offset", remote_addr, request, status FROM rec WHERE valid"""

LOG_KPI_REPORT_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT 'views' AS report, request AS item, count(*) AS value FROM rec
 WHERE valid AND request IN (SELECT page FROM tracked_pages) GROUP BY request
UNION ALL
SELECT 'visitors', request, count(DISTINCT remote_addr) FROM rec
 WHERE valid AND request IN (SELECT page FROM tracked_pages) GROUP BY request
UNION ALL SELECT 'hours', hour, count(*) FROM rec WHERE valid GROUP BY hour
UNION ALL SELECT 'agents', http_user_agent, count(*) FROM rec WHERE valid GROUP BY http_user_agent
UNION ALL SELECT 'referers', http_referer, count(*) FROM rec WHERE valid GROUP BY http_referer
"""

DAILY_TRACKED_PAGE_VIEWS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT day, request AS page, count(*) AS views FROM rec
WHERE valid AND request IN (SELECT page FROM tracked_pages) GROUP BY day, request
"""

HOURLY_UNIQUE_VISITORS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT hour, count(*) AS hits, count(DISTINCT remote_addr) AS visitors FROM rec WHERE valid GROUP BY hour"""

TOP_PAGES_SQL = "WITH " + LOG_RECORDS_SQL + """
, h AS (SELECT request, count(*) AS hits FROM rec WHERE valid GROUP BY request)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, request COLLATE "binary") AS INTEGER) AS pos, request, hits
FROM h ORDER BY hits DESC, request COLLATE "binary" LIMIT 20
"""

TOP_REFERER_DOMAINS_SQL = "WITH " + LOG_RECORDS_SQL + """
, h AS (SELECT referer_domain AS domain, count(*) AS hits FROM rec WHERE valid GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, domain COLLATE "binary") AS INTEGER) AS pos, domain, hits
FROM h ORDER BY hits DESC, domain COLLATE "binary" LIMIT 10
"""

STATUS_COUNTS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT status, count(*) AS lines FROM rec WHERE complete GROUP BY status"""

HOURLY_ERROR_RATE_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT hour, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) / count(*) AS error_rate
FROM rec WHERE complete AND status IS NOT NULL GROUP BY hour"""

BYTES_BY_PAGE_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT request, count(*) AS hits, count(body_bytes_sent) AS bytes_known,
       CAST(sum(body_bytes_sent) AS BIGINT) AS bytes
FROM rec WHERE valid GROUP BY request"""

REFERER_PAGE_FLOWS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT referer_domain AS domain, request AS page, count(*) AS hits FROM rec
WHERE valid AND request IN (SELECT page FROM tracked_pages) GROUP BY 1, 2"""

NEW_VISITORS_BY_DAY_SQL = "WITH " + LOG_RECORDS_SQL + """
, s AS (SELECT DISTINCT remote_addr, day FROM rec WHERE valid AND day IS NOT NULL),
f AS (SELECT remote_addr, min(day) AS first_day FROM s GROUP BY remote_addr)
SELECT s.day, count(*) AS visitors, count(*) FILTER (WHERE f.first_day = s.day) AS new_visitors
FROM s JOIN f USING (remote_addr) GROUP BY s.day"""

LABELED_CLIENT_HITS_SQL = "WITH " + LOG_RECORDS_SQL + """
, lab AS (SELECT remote_addr, bool_or(is_robot) AS is_robot FROM client_labels GROUP BY remote_addr)
SELECT day, CASE WHEN lab.is_robot THEN 'robot' WHEN NOT lab.is_robot THEN 'human' ELSE 'unlabeled' END AS label,
       count(*) AS hits, count(DISTINCT rec.remote_addr) AS addresses
FROM rec LEFT JOIN lab USING (remote_addr) WHERE valid AND day IS NOT NULL GROUP BY 1, 2"""

HUMAN_TRACKED_PAGE_VIEWS_SQL = "WITH " + LOG_RECORDS_SQL + """
SELECT request AS page, count(*) AS views, count(DISTINCT remote_addr) AS visitors FROM rec
WHERE valid AND request IN (SELECT page FROM tracked_pages)
  AND remote_addr NOT IN (SELECT remote_addr FROM client_labels WHERE is_robot)
GROUP BY request"""
