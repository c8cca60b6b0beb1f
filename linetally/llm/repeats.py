"""Removing passages that occur more than once in the corpus.

A byte goes if any string of ``SPAN`` bytes around it also starts somewhere
else, in another document or the same. Comparing every such string with every
other would shuffle one row per byte, so strings are first sorted out by anchors:

- An anchor is the place of the smallest hash among ``REACH`` neighbouring short
  substrings. Text alone decides it, so equal strings have the same anchor at
  the same distance. Each start belongs to one anchor; the starts of an anchor
  are a range, and all their strings contain the same bytes after the anchor.
- Only anchors whose following bytes occur again can have repeated strings.
- If the first and the last string of an anchor are repeated, together they
  cover all that the ones between them could. Otherwise, at the edges of a
  passage, every string of the anchor is looked up. Anchors with equal first and
  last string have all strings in common, so one of them stands for the rest.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.arrays import SMALL_SLICE_BYTES, mix, slices, text_buffer
from linetally.operators.joins import checked_broadcast
from linetally.session import discard, free_shuffles, materialize
from linetally.sources.tables import read_table

SPAN = 200
REACH = 100
SHORT = 16
_AFTER = SPAN - REACH + 1  # bytes from an anchor on that all its strings contain

_ROOT = 0x9E3779B97F4A7C15 | 1
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOW = np.uint64((1 << 26) - 1)


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's root and of its inverse (modulo 2^64)."""
    both = []
    for root in (_ROOT, pow(_ROOT, -1, 1 << 64)):
        steps = np.full(size, root, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class Strings:
    """Hashes of substrings of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(2 * SMALL_SLICE_BYTES, 1 << (len(data) + SPAN).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.inverse[starts]).view(np.int64)


def hashed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Strings]]:
    """The batches in slices, each with its bytes, their offsets and hashes; memory is bounded by the slice, not the batch."""
    for batch in slices(batches, "text", SMALL_SLICE_BYTES):
        data, offsets = text_buffer(batch.column("text"))
        yield batch, data, offsets, Strings(data)


class Anchors(NamedTuple):
    place: np.ndarray
    first: np.ndarray  # first and last start of the strings that belong to it
    last: np.ndarray
    texts: np.ndarray  # offsets of each text


def find_anchors(data: np.ndarray, offsets: np.ndarray, strings: Strings) -> Anchors:
    count = len(data) - SHORT + 1
    usable = np.maximum(np.diff(offsets) - SPAN + 1, 0)  # starts in each text
    if not usable.any():
        empty = np.zeros(0, np.int64)
        return Anchors(empty, empty, empty, np.zeros(len(offsets), np.int64))
    short = (strings.sums[SHORT:] - strings.sums[:-SHORT]) * strings.inverse[:count]
    # of equal hashes the rightmost counts
    keys = (mix(short) & ~_LOW) | (_LOW - (np.arange(count, dtype=np.uint64) & _LOW))
    width = 1
    while width * 2 <= REACH:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    keys = np.minimum(keys[:len(keys) - (REACH - width)], keys[REACH - width:])
    ends = np.concatenate([[0], np.cumsum(usable)])
    starts = np.repeat(offsets[:-1] - ends[:-1], usable) + np.arange(ends[-1])
    own = keys[starts]
    new = np.ones(len(own), bool)
    new[1:] = own[1:] != own[:-1]
    new[ends[:-1][usable > 0]] = True
    heads = np.flatnonzero(new)
    first = starts[heads]
    last = starts[np.append(heads[1:], len(own)) - 1]
    ahead = ((_LOW - (own[heads] & _LOW)).astype(np.int64) - first) & int(_LOW)
    return Anchors(first + ahead, first, last, np.searchsorted(heads, ends))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def anchor_contents(docs: DataFrame) -> DataFrame:
    """``row`` and ``contents``: a hash of the bytes that follow each anchor of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, strings in hashed_slices(batches):
            a = find_anchors(data, offsets, strings)
            yield pa.RecordBatch.from_arrays([batch.column("row"), _lists(strings.hashes(a.place, _AFTER), a.texts)],
                                             ["row", "contents"])

    return docs.select("row", "text").mapInArrow(run, "row long, contents array<long>")


def anchor_ranges(texts: DataFrame) -> DataFrame:
    """First and last string of the listed ``anchors`` (numbers within their text) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, strings in hashed_slices(batches):
            a = find_anchors(data, offsets, strings)
            listed = batch.column("anchors")
            owner = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            at = listed.flatten().to_numpy() + a.texts[owner]
            first, last, base = a.first[at], a.last[at], offsets[owner]
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(owner)), pa.array(strings.hashes(a.place[at], _AFTER)),
                pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32)),
                pa.array(strings.hashes(first, SPAN)), pa.array(strings.hashes(last, SPAN))],
                ["row", "content", "first", "last", "first_string", "last_string"])

    return texts.select("row", "text", "anchors").mapInArrow(
        run, "row long, content long, first int, last int, first_string long, last_string long")


def every_string(texts: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``string`` (a hash) for all starts in the listed ``ranges`` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, strings in hashed_slices(batches):
            listed = batch.column("ranges")
            owner = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            first, last = (listed.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            sizes = last - first + 1
            ends = np.cumsum(sizes)
            starts = np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())
            owner = np.repeat(owner, sizes)
            yield pa.RecordBatch.from_arrays([
                batch.column("row").take(pa.array(owner)), pa.array(starts.astype(np.int32)),
                pa.array(strings.hashes(starts + offsets[owner], SPAN))], ["row", "start", "string"])

    return texts.select("row", "text", "ranges").mapInArrow(run, "row long, start int, string long")


def cut_spans(texts: DataFrame) -> DataFrame:
    """Remove ``SPAN`` bytes from each of ``starts``: ``row``, ``kept_text`` (binary), ``n_removed`` and ``n_spans``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SMALL_SLICE_BYTES):
            data, offsets = text_buffer(batch.column("text"))
            kept, removed, spans = [], [], []
            for i, starts in enumerate(batch.column("starts")):
                own = data[offsets[i]:offsets[i + 1]]
                edge = np.zeros(len(own) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + SPAN, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64())], ["row", "kept_text", "n_removed", "n_spans"])

    return texts.select("row", "text", "starts").mapInArrow(run, "row long, kept_text binary, n_removed long, n_spans long")


def _repeated(strings: DataFrame, column: str) -> DataFrame:
    return strings.groupBy(column).count().where("count > 1").select(column)


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``docs`` with a ``row`` hash, and what is left of the rows that lose bytes.

    The second table has ``row``, ``kept_text``, ``n_removed`` and ``n_spans``,
    one line per distinct (``key``, text); rows missing there keep all bytes.
    Texts are compared as UTF-8 bytes; null and short texts lose nothing.
    Repeated rows are copies of each other and lose every byte from ``SPAN`` on.
    """
    docs = docs.withColumn("row", F.xxhash64(F.col(key), F.col(text)))
    named = docs.select("row", F.coalesce(text, F.lit("")).alias("text"))
    contents = materialize(anchor_contents(named), "anchor-contents")
    anchors = contents.select("row", F.posexplode("contents").alias("anchor", "content"))
    again = materialize(anchors.join(_repeated(anchors, "content"), "content", "left_semi")
                        .groupBy("row").agg(F.sort_array(F.collect_set("anchor")).alias("anchors")), "repeated-anchors")
    discard(contents)
    # Only texts with a repeated anchor are worth shuffling.
    texts = materialize(named.join(checked_broadcast(again.select("row")), "row", "left_semi").join(again, "row"), "repeat-texts")

    ranges = materialize(anchor_ranges(texts), "anchor-ranges")
    ends = materialize(_repeated(ranges.select(F.explode(F.array("first_string", "last_string")).alias("string"), "first", "last")
                                 .where("first < last").unionByName(ranges.where("first = last").select(
                                     F.col("first_string").alias("string"), "first", "last")), "string"), "repeated-ends")
    marked = materialize(
        ranges.join(ends.select(F.col("string").alias("first_string"), F.lit(True).alias("a")), "first_string", "left")
        .join(ends.select(F.col("string").alias("last_string"), F.lit(True).alias("b")), "last_string", "left")
        .withColumn("edge", F.col("a").isNull() | F.col("b").isNull()), "marked-ranges")
    discard(again, ranges, ends)
    edges = marked.where("edge").select("content").distinct()
    stand_ins = (marked.where("not edge").join(edges, "content", "left_semi")
                 .groupBy("content", "first_string", "last_string", (F.col("last") - F.col("first")).alias("size"))
                 .agg(F.min(F.struct("row", "first", "last")).alias("r")).select("r.*"))
    looked_up = (marked.where("edge").select("row", "first", "last").unionByName(stand_ins)
                 .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    strings = materialize(every_string(texts.join(looked_up, "row")), "edge-strings")
    free_shuffles(docs.sparkSession)
    found = materialize(_repeated(strings, "string"), "repeated-strings")
    free_shuffles(docs.sparkSession)
    starts = materialize(strings.join(found, "string", "left_semi").select("row", "start")
                         .unionByName(marked.where("not edge").select("row", F.explode(F.array("first", "last")).alias("start")))
                         .groupBy("row").agg(F.collect_set("start").alias("starts")), "repeat-starts")
    discard(strings, found, marked)
    left = cut_spans(texts.dropDuplicates(["row"]).join(starts, "row"))
    return docs, left


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every document loses to repeated passages, and a digest of what stays."""
    docs, left = repeated_passages(read_table(spark, data_dir, "documents", ("doc_id", "text")))
    whole = docs.select("doc_id", "row", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole_sha256"))
    changed = left.select("row", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
    return whole.join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
