"""Report writers: text layout, one folder per report, quarantines, file counts."""

from __future__ import annotations

import os

import pytest

from linetally.plans import lines, quality, weblog, workbooks


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_kpi_report_writes_one_folder_per_report(spark, sf001, scratch):
    out = os.path.join(scratch, "kpi")
    weblog.write_log_kpi_report(spark, sf001, out)
    assert sorted(d for d in os.listdir(out) if not d.startswith(("_", "."))) == [
        "report=agents", "report=hours", "report=referers", "report=views", "report=visitors"]
    views = weblog.tracked_page_views(spark, sf001).collect()
    assert _lines(spark, os.path.join(out, "report=views")) == sorted(f"{r.page}\t{r.views}" for r in views)


def test_average_scores_text_and_quarantine(spark, sf001, scratch):
    out, bad = os.path.join(scratch, "avg"), os.path.join(scratch, "bad")
    lines.write_average_scores(spark, sf001, out, bad)
    avg = lines.average_scores(spark, sf001).collect()
    assert _lines(spark, out) == sorted(f"{r.name}\t{r.average}" for r in avg)
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() == quality.malformed_lines(spark, sf001).where("source = 'score_lines'").count()
    with pytest.raises(Exception):
        lines.write_average_scores(spark, sf001, out, os.path.join(scratch, "bad2"))


def test_partitioned_sort_writes_n_files(spark, sf001, scratch):
    out = os.path.join(scratch, "pairs")
    lines.write_int_pairs_partitioned_sort(spark, sf001, out, num_files=4)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 1 <= len(parts) <= 4
    for f in parts:
        rows = [tuple(map(int, line.split("\t"))) for line in open(os.path.join(out, f)).read().splitlines()]
        assert rows == sorted(rows)
    total = sum(len(open(os.path.join(out, f)).read().splitlines()) for f in parts)
    assert total == lines.parsed_int_pairs(spark, sf001).count()


def test_workbook_flow_text_and_quarantine(spark, sf001, scratch):
    out, bad = os.path.join(scratch, "flow"), os.path.join(scratch, "bad")
    workbooks.write_workbook_hourly_flow(spark, sf001, out, bad)
    flow = workbooks.workbook_hourly_flow(spark, sf001).collect()
    assert _lines(spark, out) == sorted(f"{r.hour}\t{r.flow}" for r in flow)
    data_rows = workbooks.flow_rows(spark, sf001).where("row_index > 0").count()
    assert spark.read.parquet(bad).count() + workbooks.flow_records(spark, sf001).count() == data_rows


def test_quarantine_by_source(spark, sf001, scratch):
    out = os.path.join(scratch, "quarantine")
    quality.write_malformed_lines(spark, sf001, out)
    sources = sorted(d for d in os.listdir(out) if d.startswith("source="))
    assert sources and all(s.split("=", 1)[1] in quality.LINE_TABLES or s == "source=flow_rows" for s in sources)
