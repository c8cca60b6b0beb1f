"""Incremental jobs: keep stored log tables current as lines arrive.

Each call merges one delivery of lines, whatever it holds: new lines, lines
sent again, or late ones for a day already merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import weblog as wl
from linetally.operators.batches import Ledger, merge_delivery
from linetally.plans.weblog import HOURLY_HITS_SQL, LOG_RECORDS_SQL, PARSED_ACCESS_LOG_SQL
from linetally.session import scratch_path
from linetally.sources.tables import one_per_key, read_access_lines

HITS_SCHEMA = "hour string, hits bigint, hits_before bigint, delivered_on date, changed boolean"


def _merge_hours(ledger: Ledger, lines: DataFrame, max_batches: int | None) -> list[str]:
    """Merge a delivery's valid lines into the stored hours table; returns its committed versions.

    New hours are inserted and existing hours raised by the new lines. Every
    batch leaves a full version of the small hours table, in which the hours
    it changed lie apart, with their hits before it. The table and its
    changes are thus committed as one.
    """
    valid = wl.parse_access_log(lines, extra=("received_at",)).where("valid").select("file", "offset", "received_at", "hour")

    def step(batch: DataFrame, day: dt.date, attempt: str, before: list[str], buckets: list[int]) -> None:
        ledger.add(one_per_key(batch.select("file", "offset", "hour")), attempt, before, buckets)
        delta = ledger.read("added", "hour string", [attempt]).groupBy("hour").agg(F.count(F.lit(1)).alias("hits"), F.lit(0).cast("bigint").alias("hits_before"))
        stored = ledger.read("hours", HITS_SCHEMA, before[-1:]).select("hour", "hits", F.col("hits").alias("hits_before"))
        merged = stored.unionByName(delta).groupBy("hour").agg(F.sum("hits").alias("hits"), F.sum("hits_before").alias("hits_before"))
        (merged.select("*", F.lit(day).alias("delivered_on"), (F.col("hits") > F.col("hits_before")).alias("changed"))
         .write.partitionBy("changed").parquet(ledger.path("hours", attempt)))

    return merge_delivery(ledger, lines, valid, step, max_batches)


def upsert_hourly_hits(spark: SparkSession, lines: DataFrame, state_dir: str,
                       max_batches: int | None = None) -> DataFrame:
    """Merge a delivery's valid lines into a stored hours table, and return its last committed version."""
    ledger = Ledger(spark, state_dir)
    return ledger.read("hours", HITS_SCHEMA, _merge_hours(ledger, lines, max_batches)[-1:]).select("hour", "hits")


def restate_hourly_hits(spark: SparkSession, lines: DataFrame, state_dir: str,
                        max_batches: int | None = None) -> DataFrame:
    """Merge like ``upsert_hourly_hits``, and return all changes to the stored table so far.

    One row per arrival day and hour whose count that day's lines raised:
    ``delivered_on``, ``hour``, ``hits_before`` (0 for a new hour) and
    ``hits_after``. Lines merged before change nothing and add no row. A day
    delivered in parts, by several calls, has a row for each part that
    changed the hour.
    """
    ledger = Ledger(spark, state_dir)
    versions = ledger.read("hours", HITS_SCHEMA, _merge_hours(ledger, lines, max_batches))
    return versions.where("changed").select("delivered_on", "hour", "hits_before", F.col("hits").alias("hits_after"))


def ingest_access_log(spark: SparkSession, lines: DataFrame, state_dir: str,
                      max_batches: int | None = None) -> DataFrame:
    """Append a delivery's parsed lines to the stored log table, each (file, offset) once."""
    ledger = Ledger(spark, state_dir)
    records = wl.parse_access_log(lines, extra=("received_at",)).select("received_at", *wl.RECORD_COLUMNS)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wl.access_log_table(records).schema)

    def step(batch: DataFrame, day: dt.date, attempt: str, before: list[str], buckets: list[int]) -> None:
        ledger.add(wl.access_log_table(batch), attempt, before, buckets)

    return ledger.read("added", schema, merge_delivery(ledger, lines, records, step, max_batches))


def hourly_hits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly hits kept by daily merges, run over all arrivals into a new state folder."""
    return upsert_hourly_hits(spark, read_access_lines(spark, data_dir), scratch_path(spark, "hourly-hits-upsert"))


def hourly_hits_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hours each day's arrivals added or corrected, run over all arrivals into a new state folder."""
    return restate_hourly_hits(spark, read_access_lines(spark, data_dir), scratch_path(spark, "hourly-hits-restated"))


def log_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log table built by daily exactly-once ingestion into a new state folder."""
    return ingest_access_log(spark, read_access_lines(spark, data_dir), scratch_path(spark, "log-ingest"))


# Reference SQL (DuckDB dialect): after all batches, the stored tables equal
# the batch reports on the whole input.
HOURLY_HITS_UPSERT_SQL = HOURLY_HITS_SQL
LOG_INGEST_INCREMENTAL_SQL = PARSED_ACCESS_LOG_SQL

# A line counts on the day it first arrived; each day's count adds to those before.
HOURLY_HITS_RESTATEMENTS_SQL = "WITH " + LOG_RECORDS_SQL + """
, a AS (SELECT file, "offset", CAST(min(received_at) AS DATE) AS delivered_on FROM access_lines GROUP BY file, "offset"),
d AS (SELECT delivered_on, hour, count(*) AS n FROM rec JOIN a USING (file, "offset") WHERE valid GROUP BY 1, 2),
s AS (SELECT *, CAST(sum(n) OVER (PARTITION BY hour ORDER BY delivered_on) AS BIGINT) AS hits_after FROM d)
SELECT delivered_on, hour, hits_after - n AS hits_before, hits_after FROM s"""
