"""Log models and side-by-side reports on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from helpers import duck, normalized
from linetally.plans import weblog, workbooks

MONDAY = 1_711_324_800  # 2024-03-25 00:00:00 UTC


def test_traffic_and_hits_stand_side_by_side(spark, sf001):
    want = duck(sf001).execute(f"""
        SELECT hour, f.flow, h.hits FROM ({workbooks.WORKBOOK_HOURLY_FLOW_SQL}) f
        FULL JOIN (SELECT * FROM ({weblog.HOUR_OF_DAY_HITS_SQL}) WHERE hour IS NOT NULL) h USING (hour)""").fetchall()
    assert normalized(workbooks.flow_vs_hits_by_hour(spark, sf001).collect()) == normalized(want)
