"""Approximate reports stay within their stated error of the exact counts."""

from __future__ import annotations

from linetally.plans import sketches, weblog


def _within(est: dict, exact: dict) -> None:
    assert set(est) == set(exact)
    inside = sum(1 for k in exact if abs(est[k] - exact[k]) <= (2 if exact[k] < 40 else 0.05 * exact[k]))
    assert inside >= 0.95 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_page_visitor_estimates(spark, sf001):
    est = {r.request: r.visitors for r in sketches.approx_page_visitors(spark, sf001).collect()}
    valid = weblog.valid_requests(spark, sf001)
    exact = {r.request: r.n for r in valid.select("request", "remote_addr").distinct()
             .groupBy("request").count().withColumnRenamed("count", "n").collect()}
    _within(est, exact)


def test_hourly_visitor_estimates(spark, sf001):
    est = {r.hour: r.visitors for r in sketches.approx_hourly_visitors(spark, sf001).collect()}
    exact = {r.hour: r.visitors for r in weblog.hourly_unique_visitors(spark, sf001).collect()}
    _within(est, exact)


def test_heavy_hitters_meet_the_share(spark, sf001):
    got = {r.remote_addr: r.hits for r in sketches.heavy_hitter_addresses(spark, sf001).collect()}
    valid = weblog.valid_requests(spark, sf001)
    total = valid.count()
    counts = {r.remote_addr: r["count"] for r in valid.groupBy("remote_addr").count().collect()}
    assert {a for a, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.009 * total and abs(got[a] - counts[a]) <= 0.001 * total for a in got)
