"""Visitor sessions: a client's valid requests split by inactivity gaps.

A session is a maximal run of one address's lines, ordered by instant, in
which each gap to the previous line is at most ``gap`` seconds.

A crawler can send a tenth of all lines, so a window over each address
would put that address in one task. Sessions are therefore built in two
levels. Lines are first sessionized inside (address, time bucket) windows,
whose size is bounded by one bucket of one address. Each bucket then
contributes one summary row (its first and last local session, first and
last line), and a window over those summaries, one row per active bucket
of an address, decides which local sessions continue across bucket
borders. Every line finally learns its session's start and its
predecessor inside the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import materialize

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600


def sessionize(events: DataFrame, gap: int = GAP_SECONDS, bucket: int = BUCKET_SECONDS) -> DataFrame:
    """Annotate lines with their session.

    ``events`` needs ``remote_addr``, ``instant`` (timestamp), ``request``,
    ``file`` and ``offset``, one row per line. Adds ``session_start``
    (timestamp) and ``prev_request`` (the request of the previous line of
    the same session in (instant, file, offset) order, NULL for the first).
    """
    t = F.unix_seconds("instant")
    ev = events.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / bucket))
    order = ["_t", "file", "offset"]
    in_bucket = Window.partitionBy("remote_addr", "_b").orderBy(*order)
    ev = (ev.withColumn("_prev_t", F.lag("_t").over(in_bucket))
            .withColumn("_prev_req", F.lag("request").over(in_bucket))
            .withColumn("_brk", F.when(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > gap), 1)
                        .otherwise(0))
            .withColumn("_loc", F.sum("_brk").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - 1)
            .withColumn("_loc_start", F.last(F.when(F.col("_brk") == 1, F.col("_t")), ignorenulls=True).over(
                in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    # Written once: both the bucket summaries and the final labelling read
    # these rows, and recomputing them would parse and shuffle the log twice.
    ev = materialize(ev, "session-lines")

    summary = ev.groupBy("remote_addr", "_b").agg(
        F.max("_loc").alias("_last_loc"),
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.max(F.when(F.col("_loc") == 0, F.lit(None)).otherwise(F.col("_loc_start"))).alias("_last_start_multi"),
        F.min_by("request", F.struct(*order)).alias("_first_req"),
        F.max_by("request", F.struct(*order)).alias("_last_req"),
    )
    by_bucket = Window.partitionBy("remote_addr").orderBy("_b")
    s = (summary
         .withColumn("_prev_last_t", F.lag("_last_t").over(by_bucket))
         .withColumn("_prev_multi", F.lag(F.col("_last_loc") > 0).over(by_bucket))
         .withColumn("_prev_last_start", F.lag("_last_start_multi").over(by_bucket))
         .withColumn("_prev_last_req", F.lag("_last_req").over(by_bucket))
         .withColumn("_merged", F.coalesce(F.col("_first_t") - F.col("_prev_last_t") <= gap, F.lit(False))))
    reset_value = (F.when(~F.col("_merged"), F.col("_first_t"))
                   .when(F.col("_prev_multi"), F.col("_prev_last_start")))
    s = (s.withColumn("_reset", reset_value)
          .withColumn("_grp", F.count("_reset").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    s = s.withColumn("_first_head", F.first("_reset", ignorenulls=True).over(
        Window.partitionBy("remote_addr", "_grp").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    s = s.select("remote_addr", "_b", "_last_loc", "_first_head", "_merged", "_prev_last_req")

    out = ev.join(s, ["remote_addr", "_b"])
    start = F.when(F.col("_loc") == 0, F.col("_first_head")).otherwise(F.col("_loc_start"))
    prev = (F.when(F.col("_prev_t").isNull(), F.when(F.col("_merged"), F.col("_prev_last_req")))
            .when(F.col("_brk") == 1, F.lit(None))
            .otherwise(F.col("_prev_req")))
    return out.select(*events.columns, F.timestamp_seconds(start).alias("session_start"),
                      prev.alias("prev_request"))


def sessions(annotated: DataFrame) -> DataFrame:
    """One row per session: remote_addr, session_start, session_end, hits, pages."""
    return annotated.groupBy("remote_addr", "session_start").agg(
        F.max("instant").alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("request").alias("pages"))


def landing_pages(annotated: DataFrame) -> DataFrame:
    """Sessions per landing request (earliest line; ties to the smallest request)."""
    first = (annotated.where(F.col("instant") == F.col("session_start"))
             .groupBy("remote_addr", "session_start").agg(F.min("request").alias("request")))
    return first.groupBy("request").agg(F.count(F.lit(1)).alias("sessions"))


def transitions(annotated: DataFrame) -> DataFrame:
    """Moves between consecutive requests of a session, counted per pair."""
    moves = annotated.where(F.col("prev_request").isNotNull())
    return (moves.groupBy(F.col("prev_request").alias("from_request"), F.col("request").alias("to_request"))
            .agg(F.count(F.lit(1)).alias("moves")))
