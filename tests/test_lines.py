"""Line dialects, score statistics and orderings on hand-made lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import lines_df
from linetally.operators import stats
from linetally.operators.ordering import sort_within_keys, top_n, with_positions
from linetally.operators.parsing import parse_lines, parsed, quarantined

# Twelve sample score lines over four names, with their known integer means.
SAMPLE_SCORES = ["dingding 23", "xiaohong 12", "xiaoming 123", "xiaozhang 23", "dingding 12", "xiaohong 9",
                 "xiaoming 96", "xiaozhang 45", "dingding 45", "xiaohong 23", "xiaoming 59", "xiaozhang 45"]


def test_sample_averages(spark):
    avg = stats.average_score(parsed(lines_df(spark, SAMPLE_SCORES), "score"))
    assert {r.name: r.average for r in avg.collect()} == {
        "dingding": 26, "xiaohong": 14, "xiaoming": 92, "xiaozhang": 37}


def test_average_truncates_toward_zero_and_does_not_overflow(spark):
    df = lines_df(spark, ["n -3", "n -4", "big 2147483647", "big 2147483647"])
    assert {r.name: r.average for r in stats.average_score(parsed(df, "score")).collect()} == {
        "n": -3, "big": 2147483647}


def test_average_does_not_depend_on_partitioning(spark):
    df = lines_df(spark, ["m 1", "m 2", "m 9"]).repartition(3)
    assert stats.average_score(parsed(df, "score")).first().average == 4


def test_score_dialect_outcomes(spark):
    # Made-up score lines, one per rule.
    df = lines_df(spark, ["", "   ", "solo", "a n/a", "a 12.5", "a 3000000000", "  b\t+7 extra", "c\f-2"])
    out = [(r.outcome, r.name, r.score) for r in parse_lines(df, "score").orderBy("offset").collect()]
    assert out == [("skipped", None, None), ("skipped", None, None), ("malformed", "solo", None),
                   ("malformed", "a", None), ("malformed", "a", None), ("malformed", "a", None),
                   ("ok", "b", 7), ("ok", "c", -2)]


def test_measure_dialect(spark):
    df = lines_df(spark, ["Ford\t403640", "Great Wall\t\t 12 ", "spaces only 5", "x\t1\textra", "y\t", ""])
    got = [(r.name, r.total) for r in parsed(df, "measure").orderBy("offset").collect()]
    assert got == [("Ford", 403640), ("Great Wall", 12), ("x", 1)]
    assert quarantined(df, "measure", "measure_lines").count() == 3


def test_int_pair_dialect(spark):
    df = lines_df(spark, ["10 2", "9 5", "10 -1", "9 5", "7", "", "x 1", "1 99999999999"])
    got = [(r.first, r.second) for r in parsed(df, "int_pair").orderBy("first", "second").collect()]
    assert got == [(7, 0), (9, 5), (9, 5), (10, -1), (10, 2)]
    assert quarantined(df, "int_pair", "int_pair_lines").count() == 2


def test_text_pair_dialect(spark):
    df = lines_df(spark, ["9 5", "10 10", "10 2", "9 5", "a 1", "B 1", "a  1", "a\t1", "lonely", "b 2 x", "c 3 "])
    got = sorted((r.first, r.second) for r in parsed(df, "text_pair").collect())
    assert got == sorted([("9", 5), ("10", 10), ("10", 2), ("9", 5), ("a", 1), ("B", 1), ("b", 2), ("c", 3)])
    assert quarantined(df, "text_pair", "text_pair_lines").count() == 3


def test_positions_follow_the_order_on_many_partitions(spark):
    rows = [(f"n{i % 7}", (i * 37) % 11, "f", i) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, total bigint, file string, offset bigint").repartition(9)
    got = with_positions(df, [F.col("total").desc(), F.col("name").asc()], ("file", "offset"))
    ordered = sorted(rows, key=lambda r: (-r[1], r[0], r[2], r[3]))
    assert [(r.pos, r.name, r.total) for r in got.orderBy("pos").collect()] == [
        (i + 1, r[0], r[1]) for i, r in enumerate(ordered)]


def test_distinct_pairs_use_code_point_order(spark):
    df = lines_df(spark, ["9 5", "10 10", "10 2", "9 5", "a 1", "B 1", "￠ 1", "\U0001F600 1"])
    pairs = parsed(df, "text_pair").select("first", "second").distinct()
    got = [(r.first, r.second) for r in with_positions(pairs, [F.col("first"), F.col("second")]).orderBy("pos")
           .collect()]
    assert got == [("10", 2), ("10", 10), ("9", 5), ("B", 1), ("a", 1), ("￠", 1), ("\U0001F600", 1)]


def test_top_n_keeps_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "name string, total bigint")
    got = [(r.pos, r.name) for r in top_n(df, 3, [F.col("total").desc(), F.col("name")], ["name"]).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_each_key_in_one_file_and_ordered(spark):
    rows = [(i % 13, (i * 7) % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "first int, second int")
    laid = sort_within_keys(df, "first", "second", 4).collect()
    files = {}
    for r in laid:
        files.setdefault(r.first, set()).add(r.file_no)
    assert all(len(v) == 1 for v in files.values())
    for f in range(4):
        seq = [(r.first, r.second) for r in sorted((r for r in laid if r.file_no == f), key=lambda r: r.pos)]
        assert seq == sorted(seq)
    assert sorted((r.first, r.second) for r in laid) == sorted(rows)


def test_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", 1)], "name string, average int")
    got = {r.name: r.rank for r in stats.rank_descending(df, "average").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "d": 4}


def test_quantiles_lie_within_rank_error(spark):
    rows = [("n", v) for v in range(1, 1001)]
    df = spark.createDataFrame(rows, "name string, score int")
    r = stats.score_quantiles(df).first()
    assert r.scores == 1000
    assert abs(r.p50 - 500) <= 0.01 * 1000 + 1
    assert abs(r.p90 - 900) <= 0.01 * 1000 + 1


def test_measure_separator_override(spark):
    # The bundled sample of named totals separates with spaces, not tabs.
    df = lines_df(spark, ["Ford 403640  ", "Buick 296183  "])
    assert parsed(df, "measure").count() == 0
    got = {r.name: r.total for r in parsed(df, "measure", sep=" ").collect()}
    assert got == {"Ford": 403640, "Buick": 296183}


def test_strict_mode_fails_on_malformed_line(spark):
    import pytest
    df = lines_df(spark, ["a 1", "b x"])
    assert parsed(df, "score").count() == 1
    with pytest.raises(Exception, match="malformed score line"):
        parsed(df, "score", strict=True).collect()
