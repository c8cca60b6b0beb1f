"""Related pages, search terms and the other visitor reports on hand-made visits."""

from __future__ import annotations

import collections
import itertools
import random

from pyspark.sql import functions as F

from linetally.functions.urls import parameter, percent_decoded
from linetally.operators import similarity


def most_alike(visits, k=5):
    """Every pair of pages compared."""
    of = collections.defaultdict(set)
    for page, visitor in visits:
        of[page].add(visitor)
    found = collections.defaultdict(list)
    for a, b in itertools.permutations(of, 2):
        shared = len(of[a] & of[b])
        if shared:
            found[a].append((-shared * shared / (len(of[a]) * len(of[b])), b, shared))
    return {(a, i + 1, b, n, -s) for a, others in found.items() for i, (s, b, n) in enumerate(sorted(others)[:k])}


def test_related_items_equal_all_pairs_whatever_crawlers_visit(spark):
    rng = random.Random(7)
    for crawlers in (0, 2, 11):
        visits = [(f"/p{rng.randint(0, 60)}", f"v{rng.randint(0, 80)}") for _ in range(250)]
        visits += [(f"/p{i}", f"crawler{c}") for c in range(crawlers) for i in range(90) if rng.random() < 0.8]
        got = similarity.related_items(spark.createDataFrame(visits, "page string, addr string"), "page", "addr").collect()
        assert {tuple(r) for r in got} == most_alike(visits)


def test_crawlers_do_not_pair_all_pages(spark, monkeypatch):
    expanded = []
    pairs = similarity.pairs_of_members
    monkeypatch.setattr(similarity, "pairs_of_members", lambda df, *a, **k: expanded.append(df.count()) or pairs(df, *a, **k))
    visits = [(f"/p{i}", f"crawler{c}") for c in range(8) for i in range(500)] + [("/p1", "v"), ("/p2", "v")]
    got = similarity.related_items(spark.createDataFrame(visits, "page string, addr string"), "page", "addr")
    assert got.count() == 2500 and expanded == [2]


def test_form_values_decode_to_text(spark):
    cases = {"/search?q=Caf%C3%A9&x=1": "Café", "/search?q=café": "café", "/s?a=1&q=x+y%2B&q=z": "x y+", "/s?q": "", "/s?q=": "",
             "/s?qq=1": None, "/s": None, "/s?q=100%": None, "/s?q=%4": None, "/s?q=%zz": None, "/s?q=%E9": None,
             "/s?q=a=b%3D": "a=b=", "/s?q=%C3%": None, "/s?Q=1": None}
    rows = spark.createDataFrame([(c,) for c in cases], "request string")
    out = {r[0]: r[1] for r in rows.select("request", percent_decoded(parameter(F.col("request"), "q"))).collect()}
    assert out == cases
