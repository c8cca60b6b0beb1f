"""Two-level sessions against a direct per-address computation."""

from __future__ import annotations

import datetime as dt
import random

from linetally.operators import sessions as se


def _events(seed=1, n=600):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    rows, t = [], {}
    for i in range(n):
        addr = rnd.choice(["a", "b", "c", "hot", "hot", "hot"])
        # gaps cluster around the 30-minute limit and cross hour borders
        t[addr] = t.get(addr, 0) + rnd.choice([0, 60, 1799, 1800, 1801, 3600, 7200, 30])
        rows.append(("f", i, addr, base + dt.timedelta(seconds=t[addr]), rnd.choice(["/x", "/y", "/z"])))
    return rows


def _direct(rows):
    sessions, moves, landing = {}, {}, {}
    by_addr = {}
    for r in rows:
        by_addr.setdefault(r[2], []).append(r)
    for addr, evs in by_addr.items():
        evs.sort(key=lambda r: (r[3], r[0], r[1]))
        start, prev = None, None
        for r in evs:
            if prev is None or (r[3] - prev[3]).total_seconds() > 1800:
                start = r[3]
                sessions[(addr, start)] = [r[3], 0, set()]
            else:
                moves[(prev[4], r[4])] = moves.get((prev[4], r[4]), 0) + 1
            s = sessions[(addr, start)]
            s[0] = r[3]
            s[1] += 1
            s[2].add(r[4])
            prev = r
        for (a, st), _ in list(sessions.items()):
            if a == addr:
                first = min((r[4] for r in evs if r[3] == st))
                landing[(a, st)] = first
    return sessions, moves, landing


def test_sessions_match_direct_computation(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "file string, offset bigint, remote_addr string, instant timestamp, "
                                     "request string").repartition(5)
    ann = se.sessionize(df)
    want, moves, landing = _direct(rows)
    got = {(r.remote_addr, r.session_start): (r.session_end, r.hits, r.pages) for r in se.sessions(ann).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
    assert {(r.from_request, r.to_request): r.moves for r in se.transitions(ann).collect()} == moves
    land = {}
    for v in landing.values():
        land[v] = land.get(v, 0) + 1
    assert {r.request: r.sessions for r in se.landing_pages(ann).collect()} == land
