"""Sorted reports keep their order when their part files are read by name."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from linetally.functions.numbers import parse_bigint, parse_int
from linetally.plans import lines, quality
from linetally.sources.text import read_numbered_lines


@pytest.fixture()
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("write, job, sep", [
    (lines.write_totals_by_value_desc, lines.totals_by_value_desc, "\t"),
    (lines.write_int_pairs_secondary_sort, lines.int_pairs_secondary_sort, "\t"),
    (lines.write_distinct_text_pairs_sorted, lines.distinct_text_pairs_sorted, " "),
])
def test_part_files_hold_lines_in_order(spark, sf001, tmp_path, no_coalescing, write, job, sep):
    out = tmp_path / "sorted"
    write(spark, sf001, str(out))
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) > 1
    found = [line for f in parts for line in (out / f).read_text(encoding="utf-8").split("\n")[:-1]]
    want = [f"{r[1]}{sep}{r[2]}" for r in sorted(job(spark, sf001).collect(), key=lambda r: r.pos)]
    assert found == want


def test_integers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("12\r\n",), (" 12",)], "t string")
    assert [tuple(r) for r in rows.select(parse_int("t"), parse_bigint("t")).collect()] == [(12, 12)] + [(None, None)] * 4


def test_split_files_are_numbered_in_order(spark, tmp_path):
    want = []
    for name in ("part-0", "part-1", "part-10", "part-2"):
        own = [f"{name} {i}\r é" * (i % 3) for i in range(400)]
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in own).encode())
        want += own
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in sorted(got)] == want and [r.pos for r in sorted(got)] == list(range(1, len(want) + 1))


def test_sorted_reports_quarantine_and_refuse_existing_folders(spark, sf001, tmp_path):
    lines.write_sorted_reports(spark, sf001, str(tmp_path))
    for report, table in zip(lines.SORTED_REPORTS, ("measure_lines", "int_pair_lines", "text_pair_lines")):
        bad = spark.read.parquet(str(tmp_path / "malformed" / report)).count()
        assert bad == quality.malformed_lines(spark, sf001).where(f"source = '{table}'").count() > 0
    with pytest.raises(AnalysisException):
        lines.write_totals_by_value_desc(spark, sf001, str(tmp_path / "totals_by_value_desc"))
