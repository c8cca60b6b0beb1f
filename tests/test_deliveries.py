"""Completeness of log files, pseudonyms and restated hours."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

from pyspark.sql import functions as F

from helpers import normalized
from linetally.functions.pseudonyms import hmac_sha256, pseudonymized_line
from linetally.operators import weblog as wl
from linetally.operators.coverage import file_completeness
from linetally.plans.deliveries import pseudonymized_access_lines
from linetally.plans.incremental import restate_hourly_hits
from linetally.sources.tables import read_access_lines


def test_missing_bytes_equal_those_marked_one_by_one(spark):
    rng = random.Random(3)
    now = dt.datetime(2024, 3, 1)
    rows, want = [("/a", 0, "x" * 8, now), ("/a", 15, "é1", now)], {("/a", 2, 0, 19, 6, 1)}
    for file in range(12):
        lines = {rng.randint(0, 400): "é" * rng.randint(0, 30) for _ in range(rng.randint(1, 40))}
        copies = rng.randint(0, 5)
        held = {b for offset, line in lines.items() for b in range(offset, offset + 2 * len(line) + 1)}
        size = max(held) + 1
        gaps = [b for b in range(size) if b not in held]
        want.add((f"/{file}", len(lines), copies, size, len(gaps), sum(b - 1 not in gaps for b in gaps)))
        rows += [(f"/{file}", o, t, now) for o, t in [*lines.items(), *rng.choices(list(lines.items()), k=copies)]]
    table = spark.createDataFrame(rows, "file string, offset bigint, line string, received_at timestamp")
    for block in (7, 100, 1 << 30):
        got = file_completeness(table, block).drop("last_received_at").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_hmac_equals_the_standard_library(spark):
    for key in (b"k", b"x" * 64, b"long " * 40):
        rows = spark.createDataFrame([("",), ("192.0.2.1",), ("é" * 100,)], "t string")
        for text, digest in rows.select("t", hmac_sha256(F.col("t"), key)).collect():
            assert digest == hmac.new(key, text.encode(), hashlib.sha256).hexdigest()


def test_only_address_and_user_are_replaced(spark):
    # made-up log lines
    def name(text):
        return "x" + hmac.new(b"key", text.encode(), hashlib.sha256).hexdigest()[:32]

    cases = {"": "", "   ": "   ", "192.0.2.1": name("192.0.2.1"), " 192.0.2.1 ": f" {name('192.0.2.1')} ",
             "192.0.2.1 -": f"{name('192.0.2.1')} -", "a  b   Ann [x]  \"GET\"\ty ": f"{name('a')}  b   {name('Ann')} [x]  \"GET\"\ty ",
             "a - - b": f"{name('a')} - - b", "a - ": f"{name('a')} - ", "a - ann\n": f"{name('a')} - {name('ann' + chr(10))}"}
    rows = spark.createDataFrame([(c,) for c in cases], "line string")
    assert {r[0]: r[1] for r in rows.select("line", pseudonymized_line(F.col("line"), b"key")).collect()} == cases


def test_visitor_reports_stay_the_same_behind_pseudonyms(spark, sf001):
    def reports(lines):
        parsed = wl.parse_access_log(lines.select("file", "offset", "line"))
        valid = wl.valid_requests(parsed, ("hour", "remote_addr", "request"))
        return [normalized(valid.groupBy(by).agg(F.count("*"), F.count_distinct("remote_addr")).collect()) for by in ("hour", "request")]

    hidden = pseudonymized_access_lines(spark, sf001, "a key")
    assert reports(hidden) == reports(read_access_lines(spark, sf001))
    addresses = {r[0] for r in read_access_lines(spark, sf001).select(F.substring_index("line", " ", 1)).distinct().collect()}
    shown = {r[0] for r in hidden.select(F.substring_index("line", " ", 1)).distinct().collect()}
    assert len(shown) == len(addresses) and not (shown & addresses) - {""}


def _hits(spark, visits):
    """Made-up log lines from (offset, hour of the request, day of arrival)."""
    rows = [("log", o, dt.datetime(2024, 3, day, 12),
             f'10.0.0.1 - - [01/Mar/2024:{hour:02}:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "Mozilla/5.0 (X11)"') for o, hour, day in visits]
    return spark.createDataFrame(rows, "file string, offset bigint, received_at timestamp, line string")


def test_restated_hours_are_listed_once(spark, tmp_path):
    first, second = _hits(spark, [(1, 9, 1), (2, 9, 1), (3, 10, 2), (1, 9, 2), (4, 9, 2)]), _hits(spark, [(5, 10, 1), (4, 9, 3), (6, 9, 3)])
    day1, day2, day3 = (dt.date(2024, 3, d) for d in (1, 2, 3))
    want = [(day1, "2024030109", 0, 2), (day2, "2024030109", 2, 3), (day2, "2024030110", 0, 1)]
    later = [(day1, "2024030110", 1, 2), (day3, "2024030109", 3, 4)]
    state = str(tmp_path)
    assert normalized(restate_hourly_hits(spark, first, state, max_batches=1).collect()) == normalized(want[:1])
    assert normalized(restate_hourly_hits(spark, first, state).collect()) == normalized(want)
    assert normalized(restate_hourly_hits(spark, first, state).collect()) == normalized(want)
    assert normalized(restate_hourly_hits(spark, second, state).collect()) == normalized(want + later)
