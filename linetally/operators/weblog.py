"""Web access-log operators: parsing, validity, tracked pages and KPIs.

``parse_access_log`` turns raw lines into typed records; every report below
is a projection, filter and aggregation over those records. Functions take
and return DataFrames and never trigger a job on the log itself.

Re-sent copies of a line share ``file`` and ``offset`` and are identical.
Reports therefore filter and project first and only then drop copies
(``one_per_key``), so the de-duplication shuffle carries a few narrow
columns of the surviving rows instead of whole raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions import accesslog as al
from linetally.operators.joins import checked_broadcast
from linetally.sources.tables import one_per_key

RECORD_COLUMNS = ["file", "offset", "remote_addr", "remote_user", "time_local", "request", "status",
                  "body_bytes_sent", "http_referer", "http_user_agent", "valid", "event_time", "hour",
                  "referer_domain"]


def parse_access_log(lines: DataFrame, extra: tuple[str, ...] = (), with_time: bool = True) -> DataFrame:
    """Typed log records, one per input row, invalid lines kept and flagged.

    Adds, besides the record columns, ``complete`` (at least 12 tokens) and
    ``zone``; with ``with_time`` also ``event_time``, ``hour``, ``day``
    (wall-clock date), ``hour_of_day`` (two digits) and ``instant`` (UTC
    time from the zone offset). Reports that use no time leave it out, and
    columns a caller does not select are pruned by the optimizer.
    """
    # The token array and the wall-clock time are each computed once per row
    # behind a one-element explode. Filters on derived fields cannot be
    # pushed below a generator, so they test the computed values instead of
    # repeating the split (or the time parse) once per predicate.
    tok = lines.select("file", "offset", *extra, "line", F.explode(F.array(al.tokens("line"))).alias("_t"))
    t = F.col("_t")
    referer = al.field(t, 10)
    fields = tok.select(
        "file", "offset", *extra, "line",
        al.field(t, 0).alias("remote_addr"),
        al.field(t, 1).alias("remote_user"),
        al.time_local(t).alias("time_local"),
        al.field(t, 4).alias("zone"),
        al.field(t, 6).alias("request"),
        al.status(t).alias("status"),
        al.bytes_sent(t).alias("body_bytes_sent"),
        referer.alias("http_referer"),
        al.user_agent(t).alias("http_user_agent"),
        al.is_valid(t).alias("valid"),
        al.complete(t).alias("complete"),
        al.referer_domain(referer).alias("referer_domain"),
    )
    if not with_time:
        return fields
    ts = F.col("event_time")
    timed = fields.select("*", F.explode(F.array(al.wall_clock(F.col("time_local")))).alias("event_time"))
    return timed.select(
        "*",
        al.hour_bucket(ts).alias("hour"),
        al.calendar_day(ts).alias("day"),
        al.hour_of_day(ts).alias("hour_of_day"),
        al.instant(ts, F.col("zone")).alias("instant"),
    )


def access_log_table(parsed: DataFrame) -> DataFrame:
    """The stored log table: one record per distinct (file, offset)."""
    return one_per_key(parsed.select(*RECORD_COLUMNS))


def valid_requests(parsed: DataFrame, columns: tuple[str, ...] = ("remote_addr", "request", "status")) -> DataFrame:
    """Valid lines, once per (file, offset), with the requested columns."""
    return one_per_key(parsed.where("valid").select("file", "offset", *columns))


def tracked_page_set(pages: DataFrame) -> DataFrame:
    """Distinct tracked page paths, checked small enough to broadcast."""
    return checked_broadcast(pages.select("page").where(F.col("page").isNotNull()).distinct())


def tracked_views(parsed: DataFrame, pages: DataFrame, columns: tuple[str, ...] = ("remote_addr",)) -> DataFrame:
    """Valid lines whose path equals a tracked page exactly, once per line.

    The page list joins by broadcast (its size is checked), so matching
    needs no shuffle of the log; only the matching narrow rows are then
    de-duplicated.
    """
    views = (parsed.where("valid")
             .select("file", "offset", "request", *columns)
             .join(tracked_page_set(pages), F.col("request") == F.col("page"), "inner")
             .drop("request"))
    return one_per_key(views)


def count_by(df: DataFrame, keys: list[str] | str, name: str) -> DataFrame:
    """Rows per key; partial counts are combined map-side before the shuffle."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def page_views(views: DataFrame) -> DataFrame:
    return count_by(views, "page", "views")


def page_visitors(views: DataFrame) -> DataFrame:
    """Exact distinct client addresses per page, never accumulated across pages."""
    return views.groupBy("page").agg(F.count_distinct("remote_addr").alias("visitors"))


def hits_by(parsed: DataFrame, column: str, alias: str | None = None, name: str = "hits") -> DataFrame:
    """Valid lines per value of ``column`` (NULL is a group of its own)."""
    valid = one_per_key(parsed.where("valid").select("file", "offset", F.col(column).alias(alias or column)))
    return count_by(valid, alias or column, name)


def kpi_report(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """The five reports (views, visitors, hours, agents, referers) in one pass.

    One projection of the valid lines is de-duplicated once; each line then
    fans out to one (report, item) entry per report it feeds, and a single
    aggregation counts all five. Visitor entries carry the address, which
    is counted distinct; the other entries leave it NULL and count rows.
    """
    page = tracked_page_set(pages)
    valid = one_per_key(
        parsed.where("valid")
        .select("file", "offset", "request", "remote_addr", "hour",
                F.col("http_user_agent").alias("agent"), F.col("http_referer").alias("referer"))
        .join(page, F.col("request") == F.col("page"), "left"))
    entry = "struct<report:string,item:string,addr:string>"
    fan = F.filter(F.array(
        F.when(F.col("page").isNotNull(), F.struct(F.lit("views").alias("report"), F.col("page").alias("item"),
                                                   F.lit(None).cast("string").alias("addr"))),
        F.when(F.col("page").isNotNull(), F.struct(F.lit("visitors").alias("report"), F.col("page").alias("item"),
                                                   F.col("remote_addr").alias("addr"))),
        F.struct(F.lit("hours").alias("report"), F.col("hour").alias("item"), F.lit(None).cast("string").alias("addr")),
        F.struct(F.lit("agents").alias("report"), F.col("agent").alias("item"), F.lit(None).cast("string").alias("addr")),
        F.struct(F.lit("referers").alias("report"), F.col("referer").alias("item"),
                 F.lit(None).cast("string").alias("addr")),
    ).cast(f"array<{entry}>"), lambda e: e.isNotNull())
    entries = valid.select(F.inline(fan))
    counted = entries.groupBy("report", "item").agg(F.count(F.lit(1)).alias("n"),
                                                    F.count_distinct("addr").alias("d"))
    return counted.select("report", "item",
                          F.when(F.col("report") == "visitors", F.col("d")).otherwise(F.col("n")).alias("value"))
