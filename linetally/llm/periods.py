"""Finds stretches of text that repeat with a period, such as a line printed over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least twice the period long, and which no neighbouring word
continues. The texts of a slice are compressed together into a run-length
grammar by turns: blocks of equal symbols become one symbol, then chosen pairs
do. Equal passages get equal symbols but for a few at their ends, so the
grammar tells how far two places of a text agree in a few steps per level.
Every run of period q holds a multiple of q at which the word equals the one q
later, so only those places are extended, to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.arrays import mix, slices
from linetally.sources.tables import read_table

MIN_LENGTH = 12

# Places compared at once, which bounds the memory of the search.
CHUNK = 2_000_000

# Runs of so many periods are remembered during the search.
LONG_RUN = 100

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Level:
    """The symbols of one level of the grammar and how they join into those of the next."""

    def __init__(self, symbols: np.ndarray, heads: np.ndarray, is_block: bool):
        self.symbols = symbols
        self.is_block = is_block
        self.first = np.append(np.flatnonzero(heads), len(symbols)).astype(np.int32)
        self.parent = (np.cumsum(heads) - 1).astype(np.int32)

    def names(self) -> np.ndarray:
        """The next level's symbols: equal children get equal names."""
        head, width = self.first[:-1], np.diff(self.first)
        last = width if self.is_block else np.where(width > 1, self.symbols[self.first[1:] - 1] + 1, 0)
        keys = self.symbols[head].astype(np.int64) * (int(last.max()) + 1) + last
        return pd.factorize(keys)[0].astype(np.int32)

    def edge(self, parents: np.ndarray, forward: bool) -> np.ndarray:
        """The child of each symbol of the next level that a reader in this direction meets first."""
        return self.first[parents] if forward else self.first[parents + 1] - 1

    def stride(self, i: np.ndarray, j: np.ndarray, forward: bool) -> np.ndarray | int:
        """How many equal symbols can be passed at once from places whose symbols are equal."""
        if not self.is_block:
            return 1
        a, b = self.parent[i], self.parent[j]
        if forward:
            return np.minimum(self.first[a + 1] - i, self.first[b + 1] - j)
        return np.minimum(i - self.first[a], j - self.first[b]) + 1


def compress(symbols: np.ndarray) -> list[Level]:
    """All levels of the grammar, from the given symbols up to a single one."""
    levels = []
    symbols = symbols.astype(np.int32)
    while len(symbols) > 1:
        heads = np.ones(len(symbols), bool)
        if len(levels) % 2 == 0:
            heads[1:] = symbols[1:] != symbols[:-1]
        else:
            # each symbol opens or closes pairs by a coin that its name and the level decide
            closes = mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 32)) & np.uint64(1) == 1
            heads[1:] = ~(closes[1:] & ~closes[:-1])
        levels.append(Level(symbols, heads, len(levels) % 2 == 0))
        symbols = levels[-1].names()
    return levels


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols agree from places ``i`` and ``j`` on, read forward or backward.

    The first and last symbol of the text occur nowhere else, and ``i < j``.
    """
    sign = 1 if forward else -1
    query, a, b = np.arange(len(i)), i, j
    parted = []
    for level in levels:
        differ = []
        up = []
        while len(query):
            equal = level.symbols[a] == level.symbols[b]
            differ.append((query[~equal], a[~equal], b[~equal]))
            query, a, b = query[equal], a[equal], b[equal]
            pa_, pb = level.parent[a], level.parent[b]
            rise = (level.edge(pa_, forward) == a) & (level.edge(pb, forward) == b)
            up.append((query[rise], pa_[rise], pb[rise]))
            query, a, b = query[~rise], a[~rise], b[~rise]
            step = sign * level.stride(a, b, forward)
            a, b = a + step, b + step
        parted.append([np.concatenate(x) for x in zip(*differ)] if differ else None)
        if not up:
            break
        query, a, b = (np.concatenate(x) for x in zip(*up))
    # Then down again from where the symbols part, to the words that part there.
    query = a = b = np.empty(0, np.int64)
    for level, found in zip(reversed(levels[:len(parted)]), reversed(parted)):
        a, b = level.edge(a.astype(np.int64), forward), level.edge(b.astype(np.int64), forward)
        while True:
            equal = np.flatnonzero(level.symbols[a] == level.symbols[b])
            if not len(equal):
                break
            step = sign * level.stride(a[equal], b[equal], forward)
            a[equal] += step
            b[equal] += step
        if found is not None:
            query, a, b = (np.concatenate(x) for x in zip((query, a, b), found))
    out = np.empty(len(i), np.int64)
    out[query] = sign * (a - i[query])
    return out


def grid_places(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run can be met: the symbol equals the one a period later.

    A run agrees with itself, shifted by its period, over its length less
    that period, so a grid that wide meets every run.
    """
    halves = np.where(sizes >= min_length, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), halves)
    period = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    width = np.maximum(min_length - period, period)
    counts = -(-(sizes[text] - period) // width)
    ends = np.cumsum(counts)
    at = 0
    while at < len(text):
        done = ends[at - 1] if at else 0
        stop = max(int(np.searchsorted(ends, done + CHUNK, "right")), at + 1)
        part = slice(at, stop)
        base = starts[text[part]] - (ends[part] - counts[part] - done) * width[part]
        place = np.arange(ends[stop - 1] - done) * np.repeat(width[part], counts[part]) + np.repeat(base, counts[part])
        shift = np.repeat(period[part], counts[part])
        same = np.flatnonzero(symbols[place] == symbols[place + shift])
        yield place[same], shift[same]
        at = stop


def find_runs(words: np.ndarray, offsets: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of the texts ``words[offsets[t]:offsets[t + 1]]`` of word numbers.

    Rows of text, start, length and smallest period, by text, start, period.
    """
    sizes = np.diff(offsets)
    starts = offsets[:-1] + np.arange(1, len(sizes) + 1)
    # a symbol of its own stands before, between and after the texts
    symbols = np.empty(len(words) + len(sizes) + 1, np.int64)
    marks = np.append(starts - 1, len(symbols) - 1)
    inside = np.ones(len(symbols), bool)
    inside[marks] = False
    symbols[inside] = words
    symbols[marks] = (words.max() + 1 if len(words) else 0) + np.arange(len(marks))
    levels, found = None, [np.empty((3, 0), np.int64)]
    # end and period of a long run around each place: multiples of its period would only find it again
    known_end, known_period = np.zeros(len(symbols), np.int64), np.ones(len(symbols), np.int64)
    for place, period in grid_places(symbols, starts, sizes, min_length):
        new = np.flatnonzero((place + period >= known_end[place]) | (period % known_period[place] != 0))
        place, period = place[new], period[new]
        if not len(place):
            continue
        levels = levels or compress(symbols)
        after = common_extension(levels, place, place + period, True)
        before = common_extension(levels, place - 1, place - 1 + period, False)
        run = np.flatnonzero(after + before >= np.maximum(min_length - period, period))
        new = np.unique(np.stack([(place - before)[run], (place + period + after)[run], period[run]]), axis=1)
        found.append(new)
        for start, end, q in new[:, new[1] - new[0] >= LONG_RUN * new[2]].T.tolist():
            if end > known_end[start]:
                known_end[start:end], known_period[start:end] = end, q
    start, end, period = np.concatenate(found, axis=1)
    # a multiple of a run's period gives the same stretch again
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[fresh], end[fresh], period[fresh]
    text = np.searchsorted(starts, start, "right") - 1
    order = np.lexsort((period, start))
    return np.stack([text, start - starts[text], end - start, period], axis=1)[order]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and each text's offsets among them."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.where(pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0,
                      pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, ""))
    return words, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document its runs of ``min_length`` words or more, and its text with each run cut to one period.

    Reads ``doc_id`` and ``text`` only; every row gives one row, repeated
    ids too. ``runs`` lists them by start, then period, counted in words
    from 0. ``collapsed`` holds the words left, joined by single spaces. A
    null, empty or blank text has no words, no runs and an empty ``collapsed``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = _split(batch.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            text, start, length, period = find_runs(numbers, offsets, min_length).T
            # words of a run after its first period go
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, offsets[text] + start + period, 1)
            np.add.at(cover, offsets[text] + start + length, -1)
            left = np.cumsum(cover[:-1]) == 0
            left_before = np.concatenate([[0], np.cumsum(left)])
            kept = pa.ListArray.from_arrays(pa.array(left_before[offsets].astype(np.int32)), words.filter(pa.array(left)))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds), runs),
                 pc.binary_join(kept, " ")], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # the longest run, of equal ones the first, then the one of smallest period
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", F.col("best.start").alias("start"), (-F.col("best.order")).alias("length"),
        F.col("best.period").alias("period"),
        F.expr("-1000 * best.order div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of every document of the ``documents`` table."""
    return run_digests(read_table(spark, data_dir, "documents", ("doc_id", "text")))
