"""Workbook rows: numbering, rendering and traffic records."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from linetally.operators import workbooks as wb
from linetally.operators.stats import exact_medians
from linetally.operators.workbooks import with_typical_flow
from linetally.plans import workbooks

CELLS = "array<struct<col:int,kind:string,flag:boolean,number:double,ts:timestamp_ntz,text:string>>"


def cell(col, kind, flag=None, number=None, ts=None, text=None):
    return (col, kind, flag, number, ts, text)


def rows(spark):
    header = [cell(0, "text", text="no"), cell(1, "text", text="time"), cell(3, "text", text="flow")]
    data = [
        ("w.xls", 0, 0, header),
        ("w.xls", 0, 1, [cell(0, "number", number=1.0), cell(1, "date", ts=dt.datetime(2024, 1, 1, 8, 15)),
                         cell(2, "boolean", flag=True), cell(3, "text", text="100")]),
        ("w.xls", 0, 3, [cell(0, "number", number=2.0), cell(1, "date", ts=dt.datetime(2024, 2, 2, 8, 45)),
                         cell(2, "blank"), cell(3, "number", number=50.0)]),
        ("w.xls", 1, 0, header),
        ("w.xls", 1, 1, [cell(0, "number", number=3.0), cell(1, "text", text="2024/01/01 23:00:00"),
                         cell(3, "text", text=" 7 ")]),
        ("w.xls", 1, 2, [cell(0, "number", number=1.0e7), cell(1, "text", text="2024-01-01 23:00"),
                         cell(3, "number", number=2.5)]),
        ("w.xls", 1, 3, [cell(0, "number", number=0.25), cell(3, "error")]),
    ]
    return spark.createDataFrame(data, f"path string, sheet_index int, row_index int, cells {CELLS}")


def test_record_numbers_run_across_sheets(spark):
    got = [(r.sheet_index, r.row_index, r.record_index) for r in
           wb.records(rows(spark)).orderBy("record_index").collect()]
    assert got == [(0, 1, 0), (0, 3, 1), (1, 1, 2), (1, 2, 3), (1, 3, 4)]


def test_rendered_lines(spark):
    lines = {(r.sheet_index, r.row_index): r.line for r in wb.lines(rows(spark)).collect()}
    assert lines[(0, 1)] == "1.0\t2024/01/01 08:15:00\ttrue\t100\t"
    assert lines[(0, 3)] == "2.0\t2024/02/02 08:45:00\t\t50.0\t"
    assert lines[(1, 2)] == "1.0E7\t2024-01-01 23:00\t2.5\t"
    assert lines[(1, 3)] == "0.25\t\t"


def test_flow_records_and_hourly_totals(spark):
    recs = wb.flow_records(rows(spark))
    assert sorted((r.sheet_index, r.row_index, r.hour, r.flow) for r in recs.collect()) == [
        (0, 1, "08", 100), (0, 3, "08", 50), (1, 1, "23", 7)]
    assert {r.hour: r.flow for r in wb.flow_by_hour(recs).collect()} == {"08": 150, "23": 7}
    bad = wb.malformed_rows(rows(spark)).collect()
    assert sorted(r.position for r in bad) == [(1 << 32) + 2, (1 << 32) + 3]


def test_daily_flow_needs_full_timestamps(spark):
    got = {(r.day, r.hour): r.flow for r in wb.daily_hourly_flow(rows(spark)).collect()}
    assert got == {(dt.date(2024, 1, 1), "08"): 100, (dt.date(2024, 2, 2), "08"): 50,
                   (dt.date(2024, 1, 1), "23"): 7}


def test_file_totals(spark):
    r = wb.file_totals(rows(spark)).first()
    assert (r.sheets, r.data_rows, r.good_rows, r.flow) == (2, 5, 3, 157)


def test_exact_medians_of_any_whole_numbers(spark):
    rng = random.Random(2)
    groups = {"ties": [5] * 7 + [9], "one": [-3], "ends": [-(1 << 63), (1 << 63) - 1, 0, 1], "two": [1 << 40, (1 << 40) + 1]}
    groups |= {f"g{i}": [rng.choice([rng.randint(-5, 5), rng.randint(-(1 << 62), 1 << 62), 70_000]) for _ in range(rng.randint(1, 30))]
               for i in range(20)}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v bigint")
    got = {r.g: (r.low, r.high) for r in exact_medians(rows, "g", "v").collect()}
    assert got == {g: (sorted(v)[(len(v) - 1) // 2], sorted(v)[len(v) // 2]) for g, v in groups.items()}


def test_outliers_and_clean_rows_are_all_records(spark, sf001, tmp_path):
    workbooks.write_flow_without_outliers(spark, sf001, str(tmp_path / "clean"), str(tmp_path / "outliers"))
    clean, outliers = spark.read.parquet(str(tmp_path / "clean")), spark.read.parquet(str(tmp_path / "outliers"))
    assert clean.count() + outliers.count() == workbooks.flow_records(spark, sf001).count() and outliers.count() > 0
    scaled = workbooks.flow_records(spark, sf001).withColumn("flow", F.col("flow") * 7)
    assert with_typical_flow(scaled).where("outlier").count() == outliers.count()
