"""Incremental jobs resume after a stop and never count a line twice."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from helpers import normalized
from linetally.operators import weblog as wl
from linetally.plans.incremental import ingest_access_log, upsert_hourly_hits
from linetally.sources.tables import read_access_lines


def _lines(spark, data_dir):
    # a few days of the sample log keep the test short
    lines = read_access_lines(spark, data_dir)
    return lines.where(F.col("received_at") < F.lit("2024-03-06 00:00:00").cast("timestamp"))


def test_upsert_resumes_and_ignores_replays(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    partial = upsert_hourly_hits(spark, lines, scratch, max_batches=2)
    days = sorted(r.d for r in lines.select(F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / 86400).cast("int")).cast("string").alias("d")).distinct().collect())
    received = lines.where(F.unix_seconds("received_at") < F.unix_seconds(
        F.lit(days[2] + " 00:00:00").cast("timestamp_ntz").cast("timestamp")))
    prefix = wl.hits_by(wl.parse_access_log(received.select("file", "offset", "line")), "hour")
    assert normalized(partial.collect()) == normalized(prefix.collect())
    done = upsert_hourly_hits(spark, lines, scratch)
    again = upsert_hourly_hits(spark, lines, scratch)
    expected = wl.hits_by(wl.parse_access_log(lines.select("file", "offset", "line")), "hour")
    assert normalized(done.collect()) == normalized(expected.collect())
    assert normalized(again.collect()) == normalized(expected.collect())


def test_ingest_resumes_without_duplicates(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    ingest_access_log(spark, lines, scratch, max_batches=1)
    table = ingest_access_log(spark, lines, scratch)
    expected = wl.access_log_table(wl.parse_access_log(lines.select("file", "offset", "line")))
    assert table.count() == table.select("file", "offset").distinct().count()
    assert normalized(table.collect()) == normalized(expected.select(*table.columns).collect())


def test_late_and_repeated_deliveries_merge(spark, sf001, tmp_path):
    lines = _lines(spark, sf001).where(F.col("received_at") < F.lit("2024-03-04 00:00:00").cast("timestamp"))
    half = F.pmod(F.xxhash64("file", "offset"), F.lit(2)) == 0
    first_day = F.col("received_at") < F.lit("2024-03-02 00:00:00").cast("timestamp")
    deliveries = [lines.where(first_day & half), lines.where(~(first_day & half)), lines.where(first_day)]
    received = None
    for delivery in deliveries:
        received = delivery if received is None else received.unionByName(delivery)
        hours = upsert_hourly_hits(spark, delivery, str(tmp_path / "hours"))
        table = ingest_access_log(spark, delivery, str(tmp_path / "table"))
        parsed = wl.parse_access_log(received.select("file", "offset", "line"))
        assert normalized(hours.collect()) == normalized(wl.hits_by(parsed, "hour").collect())
        assert normalized(table.collect()) == normalized(wl.access_log_table(parsed).select(*table.columns).collect())


def _delivery(spark, rows):
    """Made-up log lines from (file, offset, day of March on which they arrived or None)."""
    line = '10.0.0.1 - - [04/Mar/2024:10:00:00 +0000] "GET /p HTTP/1.1" 200 5 "-" "Mozilla/5.0 (X11)"'
    rows = [(file, offset, day and dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc), line) for file, offset, day in rows]
    return spark.createDataFrame(rows, "file string, offset bigint, received_at timestamp, line string").coalesce(1)


def test_lines_without_a_key_or_arrival(spark, tmp_path):
    # a line without file or offset equals no other: it counts once on each day; one that never arrived doesn't count
    lines = _delivery(spark, [("a", 1, 4), ("a", 1, 4), ("a", 1, 5), (None, 1, 4), (None, 1, 4), (None, 1, 5), ("a", None, 5), ("b", 2, None)])
    table = ingest_access_log(spark, lines, str(tmp_path / "table"))
    assert normalized(table.select("file", "offset").collect()) == [(None, 1), (None, 1), ("a", None), ("a", 1)]
    assert upsert_hourly_hits(spark, lines, str(tmp_path / "hours")).first().hits == 4
    assert ingest_access_log(spark, lines.where("received_at IS NULL"), str(tmp_path / "none")).count() == 0
