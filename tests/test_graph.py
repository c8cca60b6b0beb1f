"""Friend-graph operators against the sample graph and brute force."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from helpers import lines_df
from linetally.operators import graph as g
from linetally.session import materialize

# A six-person sample graph and its known common-friend lists.
SAMPLE = ["A B C D E F", "B A C D E", "C A B E", "D A B E", "E A B C D", "F A"]
SAMPLE_OUT = {("A", "B"): "C:D:E", ("A", "C"): "B:E", ("A", "D"): "B:E", ("A", "E"): "B:C:D",
              ("B", "C"): "A:E", ("B", "D"): "A:E", ("B", "E"): "A:C:D", ("B", "F"): "A",
              ("C", "D"): "A:B:E", ("C", "E"): "A:B", ("C", "F"): "A", ("D", "E"): "A:B", ("D", "F"): "A",
              ("E", "F"): "A"}


def _adj(spark, lines):
    return g.adjacency(lines_df(spark, lines))


def test_sample_common_friends(spark):
    got = {(r.person_a, r.person_b): r.common for r in g.common_friends(_adj(spark, SAMPLE)).collect()}
    assert got == SAMPLE_OUT


def test_pair_keys_stay_apart_and_repeats_stay(spark):
    got = {(r.person_a, r.person_b): r.common for r in
           g.common_friends(_adj(spark, ["x 1 23", "y 12 3", "z q p p", "z p q", "lonely", ""])).collect()}
    assert got == {("1", "23"): "x", ("12", "3"): "y", ("p", "q"): "z:z"}


def _random_lines(seed=3, owners=40, ids=60, max_friends=30):
    rnd = random.Random(seed)
    out = []
    for o in range(owners):
        friends = [str(rnd.randrange(ids)) for _ in range(rnd.randrange(max_friends))]
        out.append(" ".join([str(o)] + friends))
    return out


def test_block_split_expansion_equals_direct_expansion(spark):
    lines = _random_lines(max_friends=80)
    adj = _adj(spark, lines)
    direct = sorted(tuple(r) for r in g.pairs_within(adj, ["file", "offset", "owner"], "friends", block=10_000)
                    .collect())
    blocked = sorted(tuple(r) for r in g.pairs_within(adj, ["file", "offset", "owner"], "friends", block=7)
                     .collect())
    assert blocked == direct
    expected = 0
    for line in lines:
        d = len(set(line.split()[1:]))
        expected += d * (d - 1) // 2
    assert len(direct) == expected


def _edges(lines):
    e = set()
    for line in lines:
        t = line.split()
        if t:
            e |= {(t[0], f) for f in t[1:] if f != t[0]}
    return e


def test_mutual_measures_against_brute_force(spark):
    lines = _random_lines(seed=5, owners=30, ids=30, max_friends=20)
    e = _edges(lines)
    nodes = {x for line in lines for x in line.split()}
    mutual = {frozenset(p) for p in e if (p[1], p[0]) in e}
    nbrs = {n: {x for p in mutual if n in p for x in p if x != n} for n in nodes}
    adj = _adj(spark, lines)
    got = {(r.person_a, r.person_b): r.common for r in g.mutual_friends(adj).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(nodes), 2):
        common = sorted(nbrs[a] & nbrs[b])
        if common:
            want[(a, b)] = ":".join(common)
    assert got == want
    tri = {n: 0 for n in nodes if nbrs[n]}
    for a, b, c in itertools.combinations(sorted(nodes), 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= mutual:
            for x in (a, b, c):
                tri[x] += 1
    assert {r.person: r.triangles for r in g.triangles(adj).collect()} == tri
    assert sorted(tuple(r) for r in g.one_way(g.edges(adj)).collect()) == sorted(p for p in e if (p[1], p[0]) not in e)


def test_components_and_distances(spark):
    lines = ["1 2", "2 3", "3 4", "9 8", "8 7", "5", "1 10", "10 11 12"]
    adj = _adj(spark, lines)
    comp = {r.person: r.component for r in g.components(adj).collect()}
    assert comp == {"1": "1", "2": "1", "3": "1", "4": "1", "10": "1", "11": "1", "12": "1",
                    "7": "7", "8": "7", "9": "7", "5": "5"}
    hops = {r.person: r.hops for r in g.hops_from(adj, "1").collect()}
    assert hops == {"1": 0, "2": 1, "10": 1, "3": 2, "11": 2, "12": 2, "4": 3}


def test_components_that_are_stars_need_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(g, "materialize", lambda df, purpose: written.append(purpose) or materialize(df, purpose))
    links = spark.createDataFrame([(1, 2), (1, 3), (4, 5)], "lo long, hi long")
    assert sorted(map(tuple, g.component_centres(links).collect())) == [(2, 1), (3, 1), (5, 4)]
    assert len(written) == 1


def test_pagerank_sends_no_ranks_through_the_driver(spark, monkeypatch):
    plans = []

    def planned(df, purpose):
        if purpose == "rank":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(g, "materialize", planned)
    g.pagerank(_adj(spark, SAMPLE), tol=0.1)
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_pagerank_against_power_iteration(spark):
    lines = _random_lines(seed=9, owners=25, ids=35, max_friends=6)
    e = sorted(_edges(lines))
    nodes = sorted({x for line in lines for x in line.split()})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in e:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n + 0.85 * r[out == 0].sum() / n)
        for a, b in e:
            nxt[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        r = nxt
    got = {row.person: row.rank for row in g.pagerank(_adj(spark, lines)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) <= 1e-3 * r[idx[node]]


def test_recommendations_rank_by_shared_friends(spark):
    lines = ["p a b", "a q r", "b q", "q p"]
    got = [(r.person, r.pos, r.suggestion, r.score) for r in
           g.recommendations(_adj(spark, lines)).where(F.col("person") == "p").orderBy("pos").collect()]
    assert got == [("p", 1, "q", 2), ("p", 2, "r", 1)]


def test_recommendations_counted_in_parts_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    lists = {p: set(rng.sample(range(40), rng.choice((1, 4, 25)))) - {p} for p in range(0, 40, 2)}
    want = []
    for p, own in lists.items():
        scores = collections.Counter(q for f in own for q in lists.get(f, ()) if q != p and q not in own)
        best = sorted(scores.items(), key=lambda x: (-x[1], f"{x[0]:02}"))[:5]
        want += [(f"{p:02}", i + 1, f"{q:02}", n) for i, (q, n) in enumerate(best)]
    lines = [" ".join(f"{x:02}" for x in (p, *own)) for p, own in lists.items()]
    got = g.recommendations(_adj(spark, lines)).select("person", "pos", "suggestion", "score").collect()
    assert sorted(tuple(r) for r in got) == sorted(want)

    # One task's work, a few friends of friends at a time.
    monkeypatch.setattr(g, "HOPS_AT_ONCE", 7)
    table = pa.table({"owner": list(lists), "part": [0] * len(lists),
                      "friends": pa.array([sorted(own) for own in lists.values()], pa.list_(pa.int64()))})
    rows = g.suggested(table, table, 5).to_pylist()
    assert sorted((f"{r['person']:02}", f"{r['suggestion']:02}", r["score"]) for r in rows) == sorted((p, q, n) for p, _, q, n in want)


def test_bucketed_member_pairs_equal_all_pairs(spark):
    rows = [(grp, str(m)) for grp in ("big", "small") for m in range(57 if grp == "big" else 3)] + [("one", "x")]
    df = spark.createDataFrame(rows, "grp string, member string")
    got = sorted(tuple(r) for r in g.pairs_of_members(df, "grp", "member", block=8).collect())
    want = sorted((grp, *sorted((x, y))) for grp in ("big", "small", "one")
                  for x, y in itertools.combinations([m for k, m in rows if k == grp], 2))
    assert got == want


def _largest_share(df):
    """Share of the rows that the fullest task makes."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_pairs_of_one_dominant_group_are_spread(spark):
    df = spark.range(600).select(F.lit("star").alias("grp"), F.col("id").cast("string").alias("member"))
    pairs = g.pairs_of_members(df, "grp", "member", block=20)
    assert pairs.distinct().count() == 600 * 599 // 2
    assert _largest_share(pairs) < 0.3


def test_two_hops_over_one_dominant_friend_are_spread(spark):
    fans = spark.range(800).select(F.concat(F.lit("p"), "id").alias("owner"), F.lit("star").alias("friend"))
    own = spark.range(50).select(F.lit("star").alias("owner"), F.concat(F.lit("p"), "id").alias("friend"))
    hops = g.two_hops(fans.unionByName(own), block=20)
    assert hops.where("via = 'star'").distinct().count() == hops.where("via = 'star'").count() == 800 * 50 - 50
    assert hops.where("via <> 'star'").count() == 0  # they lead back to the star
    assert _largest_share(hops) < 0.3


def test_common_friends_over_several_folders(spark, scratch):
    import os
    from linetally.plans.graph import common_friends_from_text, write_common_friends
    halves = [SAMPLE[:3], SAMPLE[3:]]
    folders = []
    for i, part in enumerate(halves):
        folder = os.path.join(scratch, f"in{i}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.txt"), "w") as out:
            out.write("\n".join(part) + "\n")
        folders.append(folder)
    got = {(r.person_a, r.person_b): r.common for r in common_friends_from_text(spark, folders).collect()}
    assert got == SAMPLE_OUT
    target = os.path.join(scratch, "out")
    write_common_friends(spark, folders, target)
    written = sorted(r.value for r in spark.read.text(target).collect())
    assert written == sorted(f"{a}\t{b}\t{c}" for (a, b), c in SAMPLE_OUT.items())
