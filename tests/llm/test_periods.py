"""Periodic runs against all periods tried one by one."""

from __future__ import annotations

import random

import numpy as np

from linetally.llm.periods import find_runs, periodic_runs, run_digests


def runs_of(words, least):
    """Start, length and smallest period of every run, each period tried at each place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    kinds = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        if words:
            words += words[rng.randrange(len(words)):][:rng.randint(1, 20)] * rng.randint(2, 6)
            if rng.random() < 0.4:
                words[rng.randrange(len(words))] = 99
    return words


def test_runs_equal_all_periods_tried():
    rng = random.Random(1)
    for least in (2, 12):
        for _ in range(20):
            texts = [made_up(rng) for _ in range(40)]
            offsets = np.cumsum([0, *map(len, texts)])
            found = find_runs(np.array(sum(texts, []), np.int64), offsets, least).tolist()
            assert found == [[t, *run] for t, words in enumerate(texts) for run in runs_of(words, least)]


def test_one_word_over_and_over_is_one_run():
    assert find_runs(np.zeros(100_000, np.int64), np.array([0, 100_000])).tolist() == [[0, 0, 100_000, 1]]


def test_texts_lose_all_but_one_period(spark):
    line = "the same line again"
    texts = {0: f"start  {' '.join([line] * 5)}\nend", 1: None, 2: " \n", 3: "no run here", 4: "a " * 11, 5: "a " * 12}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert out == {0: ([(1, 20, 4)], f"start {line} end"), 1: ([], ""), 2: ([], ""), 3: ([], "no run here"),
                   4: ([], " ".join("a" * 11)), 5: ([(0, 12, 1)], "a")}


def test_odd_rows_and_empty_tables(odd_docs):
    assert run_digests(odd_docs).count() == odd_docs.count()
    assert run_digests(odd_docs).where("runs_sha256 is null or collapsed_sha256 is null").count() == 0
    assert run_digests(odd_docs.where("false")).count() == 0
