"""Properties: results do not depend on how input is split; reports add up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import lines_df
from linetally.operators import graph as g
from linetally.operators import stats
from linetally.operators import weblog as wl
from linetally.operators.parsing import parsed

score_lines = st.lists(st.tuples(st.sampled_from(["a", "b", "Gü", "c"]),
                                 st.integers(min_value=-2**31, max_value=2**31 - 1)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows=score_lines, parts=st.integers(min_value=1, max_value=7))
def test_averages_do_not_depend_on_partitioning(spark, rows, parts):
    df = lines_df(spark, [f"{n} {v}" for n, v in rows]).repartition(parts)
    got = {r.name: r.average for r in stats.average_score(parsed(df, "score")).collect()}
    want = {}
    for n in {n for n, _ in rows}:
        vals = [v for m, v in rows if m == n]
        total = sum(vals)
        q = abs(total) // len(vals)
        want[n] = q if total >= 0 else -q
    assert got == want


log_line = st.builds(
    lambda ip, day, hour, page, status, ref, agent:
    f'{ip} - - [{day}/Mar/2024:{hour:02d}:00:00 +0000] "GET {page} HTTP/1.1" {status} 5 {ref} {agent}',
    st.sampled_from(["1.1.1.1", "2.2.2.2", "3.3.3.3"]), st.integers(min_value=1, max_value=31),
    st.integers(min_value=0, max_value=23), st.sampled_from(["/a", "/b", "/a?x=1"]),
    st.sampled_from(["200", "304", "404", "500", "x"]), st.sampled_from(['"-"', '"http://r.example/p"']),
    st.sampled_from(['"curl/8"', '"Mozilla/5.0 (X11; Linux)"', '"-"']))


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(log_line, min_size=1, max_size=30), parts=st.integers(min_value=1, max_value=5))
def test_log_reports_add_up_to_valid_lines(spark, lines, parts):
    parsed_log = wl.parse_access_log(lines_df(spark, lines).repartition(parts))
    valid = parsed_log.where("valid").count()
    for col, alias in [("hour", None), ("http_user_agent", "agent"), ("http_referer", "referer")]:
        total = sum(r.hits for r in wl.hits_by(parsed_log, col, alias).collect())
        assert total == valid


adjacency = st.dictionaries(st.sampled_from(list("abcdefg")), st.sets(st.sampled_from(list("abcdefg")), max_size=6),
                            min_size=1, max_size=7)


@settings(max_examples=10, deadline=None)
@given(graph=adjacency)
def test_common_friends_equal_list_intersection_on_symmetric_graphs(spark, graph):
    sym = {k: set() for k in graph}
    for k, vs in graph.items():
        for v in vs - {k}:
            sym.setdefault(k, set()).add(v)
            sym.setdefault(v, set()).add(k)
    lines = [" ".join([k, *sorted(v)]) for k, v in sym.items()]
    got = {(r.person_a, r.person_b): r.common for r in g.common_friends(g.adjacency(lines_df(spark, lines))).collect()}
    want = {}
    people = sorted(sym)
    for i, a in enumerate(people):
        for b in people[i + 1:]:
            common = sorted(sym[a] & sym[b])
            if common:
                want[(a, b)] = ":".join(common)
    assert got == want
