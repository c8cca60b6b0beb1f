"""Spelling groups against every pair of words compared."""

from __future__ import annotations

import collections
import random
import re

from linetally.llm import spelling
from linetally.llm.spelling import spelling_groups


def near(a, b):
    """Whether one letter put in, left out or replaced makes ``b`` of ``a``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def groups_of(texts):
    counts = collections.Counter(
        w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    form, n_near = {}, {}
    for w in n:
        others = [x for x in n if near(w, x)]
        n_near[w] = len(others)
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], n_near[w], n.get(form.get(w))))
    return out


def variants(rng, kinds, length):
    """Made-up texts of misspelled words."""
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, length))) for _ in range(kinds)]
    texts = []
    for _ in range(120):
        own = []
        for w in rng.choices(words, weights=[1 / (i + 1) for i in range(kinds)], k=60):
            i = rng.randrange(len(w))
            own.append(rng.choice([w, w, w, w.upper(), w[:i] + w[i + 1:], w[:i] + "ab" + w[i + 1:], w[:i] + "É" + w[i + 1:]]))
        texts.append(rng.choice([" ", "1", "\n"]).join(own))
    return texts + [None, "", "x" * 50_000, " ".join(["y" * 30_000] * 3), " ".join(["y" * 30_001] * 6)]


def test_groups_equal_all_pairs(spark):
    texts = variants(random.Random(3), 60, 9)
    got = spelling_groups(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == groups_of(texts)


def test_large_tiles_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 3)
    texts = variants(random.Random(4), 40, 6)
    got = spelling_groups(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == groups_of(texts)


def test_empty_tables_hold_no_words(odd_docs):
    assert spelling_groups(odd_docs.where("false")).count() == 0
    assert spelling_groups(odd_docs).columns == ["word", "form", "root", "n", "n_near", "form_n"]
