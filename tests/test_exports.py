"""Text export, folder listing and the line sample."""

from __future__ import annotations

import math
import os
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from linetally.plans import exports, weblog
from linetally.sources.tables import read_line_table
from linetally.sources.text import file_inventory as list_files


def test_export_refuses_existing_target(spark, sf001, scratch):
    target = os.path.join(scratch, "report")
    lines = exports.text_report_export(spark, sf001, target).collect()
    hits = weblog.hourly_hits(spark, sf001).collect()
    assert sorted(r.line for r in lines) == sorted(f"{r.hour or ''}\t{r.hits}" for r in hits)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        exports.text_report_export(spark, sf001, target)
    assert sorted(os.listdir(target)) == before


def test_inventory_sizes_add_up(spark, sf001, scratch):
    target = os.path.join(scratch, "tree")
    listed = exports.file_inventory(spark, sf001, target).collect()
    by_folder = {}
    for r in listed:
        folder = r.path.rsplit("/", 2)[-2]
        by_folder[folder] = by_folder.get(folder, 0) + r.length
    lines = read_line_table(spark, sf001, "score_lines")
    expected = (lines.groupBy("file").agg(F.sum(F.octet_length("line") + 1).alias("n")).collect())
    want = {"file=" + quote(r.file, safe=""): r.n for r in expected}
    assert by_folder == want
    assert sorted(map(tuple, list_files(spark, target).collect())) == sorted(map(tuple, listed))


def test_sample_rate_per_hour(spark, sf001):
    sample = weblog.hourly_line_sample(spark, sf001, fraction=0.2).collect()
    again = weblog.hourly_line_sample(spark, sf001, fraction=0.2).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    valid = {r.hour: r.hits for r in weblog.hourly_hits(spark, sf001).collect()}
    kept = {}
    for r in sample:
        kept[r.hour] = kept.get(r.hour, 0) + 1
    for hour, n in valid.items():
        assert abs(kept.get(hour, 0) - 0.2 * n) <= 4 * math.sqrt(0.2 * n) + 1
