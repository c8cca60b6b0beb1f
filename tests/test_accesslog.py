"""Access-log parsing and the five log reports on hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import lines_df
from linetally.operators import weblog as wl

# Made-up log lines for the test: each exercises one parsing rule.
EDGE_LINES = [
    '192.0.2.1 - - [10/Mar/2024:02:30:00 +0000] "GET /a HTTP/1.1" 200 10 "-" "curl/8"',
    '192.0.2.1 - - [10/Mar/2024:02:59:59 +0800] "POST /a HTTP/1.1" 399 - "http://h.example/x" "Mozilla/5.0 (X11; Linux)"',
    '192.0.2.2 - - [10/Mar/2024:03:00:00 +0000] "GET /a HTTP/1.1" 304 0 "https://h.example" "curl/8"',
    '192.0.2.3 - - [10/Mar/2024:03:01:00 +0000] "GET /b HTTP/1.1" 200 10 "-" "curl/8"',
    '192.0.2.4 - - [31/Sep/2024:03:02:00 +0000] "GET /a?x=1 HTTP/1.1" 200 10 "-" "curl/8"',
    '192.0.2.5 - - [10/Mar/2024:03:03:00 +0000] "GET /a HTTP/1.1" 400 10 "-" "curl/8"',
    '192.0.2.6 - - [10/Mar/2024:03:04:00 +0000] "GET /a HTTP/1.1" 200 10 "-"',
    '192.0.2.7 - - [10/Mar/2024:03:05:00 +0000] "GET /a b HTTP/1.1" 200 10 "-" "curl/8"',
]

DEMO_LINE = ('222.68.172.190 - - [18/Sep/2013:06:49:57 +0000] "GET /images/my.jpg HTTP/1.1" 200 19939 '
             '"http://www.angularjs.cn/A00n" "Mozilla/5.0 (Windows NT 6.1) AppleWebKit/537.36 (KHTML, like Gecko) '
             'Chrome/29.0.1547.66 Safari/537.36"')


@pytest.fixture()
def parsed(spark):
    return wl.parse_access_log(lines_df(spark, EDGE_LINES))


def test_demo_line_fields(spark):
    row = wl.parse_access_log(lines_df(spark, [DEMO_LINE])).collect()[0]
    assert row.remote_addr == "222.68.172.190"
    assert row.remote_user == "-"
    assert row.time_local == "18/Sep/2013:06:49:57"
    assert row.request == "/images/my.jpg"
    assert (row.status, row.body_bytes_sent, row.valid) == (200, 19939, True)
    assert row.http_referer == '"http://www.angularjs.cn/A00n"'
    assert row.http_user_agent == '"Mozilla/5.0 (Windows'
    assert row.hour == "2013091806"
    assert row.referer_domain == "www.angularjs.cn"
    assert row.event_time == dt.datetime(2013, 9, 18, 6, 49, 57)


def test_validity_rules(parsed):
    valid = [r.valid for r in parsed.orderBy("offset").collect()]
    assert valid == [True, True, True, True, True, False, False, False]
    shifted = parsed.orderBy(F.col("offset").desc()).first()
    assert shifted.status is None  # the unescaped space moves text into the status field


def _counts(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_reports_on_edge_lines(spark, parsed):
    pages = spark.createDataFrame([("/a",), ("/b",)], "page string")
    views = wl.tracked_views(parsed, pages)
    assert _counts(wl.page_views(views), "page", "views") == {"/a": 3, "/b": 1}
    assert _counts(wl.page_visitors(views), "page", "visitors") == {"/a": 2, "/b": 1}
    assert _counts(wl.hits_by(parsed, "hour"), "hour", "hits") == {"2024031002": 2, "2024031003": 2, None: 1}
    assert _counts(wl.hits_by(parsed, "http_user_agent", "agent"), "agent", "hits") == {
        '"curl/8"': 4, '"Mozilla/5.0 (X11;': 1}
    assert _counts(wl.hits_by(parsed, "http_referer", "referer"), "referer", "hits") == {
        '"-"': 3, '"http://h.example/x"': 1, '"https://h.example"': 1}
    assert _counts(wl.hits_by(parsed, "referer_domain", "domain"), "domain", "hits") == {'"-"': 3, "h.example": 2}


@pytest.mark.parametrize("referer,domain", [
    ('"a.b/c"', '"a.b/c"'),
    ('"https://a.example:8443/x"', "a.example:8443"),
    ('"http://a.example?q=1"', "a.example?q=1"),
    ('"/local/path"', "/local/path"),
    ('"ftp://a.example/x"', "ftp:"),
])
def test_referer_domain_rule(spark, referer, domain):
    line = f'1.1.1.1 - - [10/Mar/2024:03:00:00 +0000] "GET / HTTP/1.1" 200 1 {referer} "a b"'
    assert wl.parse_access_log(lines_df(spark, [line])).first().referer_domain == domain


@pytest.mark.parametrize("time_text,expected", [
    ("1/Mar/2024:00:00:00", "2024030100"),
    ("29/Feb/2024:23:59:59", "2024022923"),
    ("30/Feb/2024:10:00:00", None),
    ("32/Mar/2024:10:00:00", None),
    ("10/March/2024:10:00:00", None),
    ("10/Mar/2024:10:00:00x", None),
    ("10/Mar/2024:24:00:00", None),
    ("10/Mar/2024:10:00:60", None),
    ("10/Mar/2024:10:00:00\r", None),
    ("10/Mar/2024:10:00:00\n", None),
])
def test_wall_clock_reading(spark, time_text, expected):
    line = f'1.1.1.1 - - [{time_text} +0000] "GET / HTTP/1.1" 200 1 "-" "a b"'
    assert wl.parse_access_log(lines_df(spark, [line])).first().hour == expected


@pytest.mark.parametrize("zone,reads", [("+0000]", True), ("+0000]\r", False), ("+0000]\n", False), ("+0000", False)])
def test_zones_end_with_their_bracket(spark, zone, reads):
    line = f'1.1.1.1 - - [10/Mar/2024:10:00:00 {zone} "GET / HTTP/1.1" 200 1 "-" "a b"'
    assert (wl.parse_access_log(lines_df(spark, [line])).first().instant is not None) == reads


def test_hours_do_not_depend_on_session_zone(spark):
    # 02:30 on 10 March 2024 does not exist in New York; the wall-clock
    # hour as written must still be 02.
    line = '1.1.1.1 - - [10/Mar/2024:02:30:00 -0500] "GET / HTTP/1.1" 200 1 "-" "a b"'
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = wl.parse_access_log(lines_df(spark, [line])).select("hour", "hour_of_day", "day", "instant").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.hour, row.hour_of_day, row.day) == ("2024031002", "02", dt.date(2024, 3, 10))
    assert row.instant == dt.datetime(2024, 3, 10, 7, 30, 0)


def test_copies_count_once(spark):
    df = lines_df(spark, EDGE_LINES[:1])
    doubled = df.unionByName(df)
    assert wl.hits_by(wl.parse_access_log(doubled), "hour").first().hits == 1


def test_kpi_report_equals_stand_alone_reports(spark, parsed):
    pages = spark.createDataFrame([("/a",), ("/b",), ("/a",)], "page string")
    report = {(r.report, r.item): r.value for r in wl.kpi_report(parsed, pages).collect()}
    views = wl.tracked_views(parsed, pages)
    expected = {}
    for kind, df, key, val in [
        ("views", wl.page_views(views), "page", "views"),
        ("visitors", wl.page_visitors(views), "page", "visitors"),
        ("hours", wl.hits_by(parsed, "hour"), "hour", "hits"),
        ("agents", wl.hits_by(parsed, "http_user_agent", "agent"), "agent", "hits"),
        ("referers", wl.hits_by(parsed, "http_referer", "referer"), "referer", "hits"),
    ]:
        expected.update({(kind, r[key]): r[val] for r in df.collect()})
    assert report == expected
