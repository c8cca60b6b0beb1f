"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

A document is the set of its distinct n-grams. All n-grams have one global
order, rare ones first, which is cut into fragments. To compare two documents,
their n-grams in common are counted in each fragment separately and the counts
summed per pair.

Pairs to compare come from three steps, so that a large group of near copies
never yields all its pairs:

1. Documents with the same minimum under a hash are compared with one of them.
   That joins nearly all members of each group into one component.
2. Two documents that similar must share an n-gram among the rarest fifth of
   each (the prefix). A few members of each component are compared with others
   that share such an n-gram, which joins the rest of large groups.
3. All pairs from different components are drawn from the prefixes and compared
   in full, so no link between components is missed.

Either way a pair is first held against a bitmap of each set: bit ``b`` tells
whether an odd number of n-grams falls on ``b``. Each n-gram that only one of
two sets has changes one bit, so sets whose bitmaps differ in more bits than
the similarity leaves n-grams to differ in can't be similar.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.arrays import SMALL_SLICE_BYTES, hash_runs, lower_ascii, mix, slices, text_buffer, word_spans
from linetally.operators.graph import component_centres
from linetally.operators.joins import checked_broadcast
from linetally.operators.ordering import top_n_per_group
from linetally.session import discard, free_shuffles, materialize
from linetally.sources.tables import read_table

GRAM_WORDS = 5
PERCENT = 80
FRAGMENTS = 4
HASHES = 3
# N-gram frequencies are counted in so many cells. Only the order of n-grams,
# and so the number of pairs compared, depends on them, never the result.
CELLS = 1 << 20
CELL_PARTS = 64  # summed side by side
BITS = 1024
FOLDED = 8
# Pairs of up to so many n-grams in all are compared in all fragments at once; more would take much disk.
GRAMS_AT_ONCE = 10_000_000
# Prefixes are searched for shared n-grams in so many turns, so that only a part of them is shuffled at a time.
TURNS = 3
# Members of a component that are compared with documents drawn by chance, in each round.
TRIES = 8

_SEEDS = [np.uint64(0xA0761D6478BD642F * (k + 1) % 2**64) for k in range(HASHES)]


def grams(texts: pa.Array, size: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of each text, repeats included, and the offsets of each text.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    words = hash_runs(lower_ascii(data), starts, ends)
    counts = np.diff(bounds)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(kept) + 1, np.int64)
    np.cumsum(kept, out=out[1:])
    at = np.repeat(bounds[:-1] - out[:-1], kept) + np.arange(out[-1])
    last = np.repeat(bounds[1:], kept)
    padded = np.append(words, np.zeros(size, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        inside = at + j < last if j else True
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[at + j], np.uint64(j))
    return mix(total), out


def gram_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """For each cell, the power of two of its n-grams' frequency: ``CELLS`` bytes in all."""
    part = CELLS // CELL_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in slices(batches, text, SMALL_SLICE_BYTES):
            cells += np.bincount((grams(batch.column(text))[0] >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        yield pa.record_batch({"part": pa.array(range(CELL_PARTS), pa.int32()),
                               "cells": pa.array([c.tobytes() for c in cells.reshape(CELL_PARTS, part)], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in parts.column("cells"))
        levels = np.minimum(np.log2(total + 1), 31).astype(np.uint8)
        return pa.table({"part": parts.column("part").slice(0, 1), "levels": pa.array([levels.tobytes()], pa.binary())})

    found = (docs.select(text).mapInArrow(count, "part int, cells binary")
             .groupBy("part").applyInArrow(add, "part int, levels binary").toArrow().sort_by("part"))
    return np.frombuffer(b"".join(found.column("levels").to_pylist()) or bytes(CELLS), np.uint8)


def ordered_sets(texts: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as places in the global order, rising.

    A place is the level of the n-gram's cell above 58 bits of its hash.
    """
    hashes, offsets = grams(texts)
    places = levels[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(58) | hashes & np.uint64((1 << 58) - 1)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        places[a:b].sort()
    new = np.ones(len(places), bool)
    new[1:] = places[1:] != places[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return places[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _signs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for the empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + sizes) | np.uint64(1), np.uint64(0)).view(np.int64)


def odd_bits(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per set, ``BITS`` bits as 64-bit integers; a bit is set where an odd number of n-grams falls on it."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(owner * BITS + (values & np.uint64(BITS - 1)).astype(np.int64), minlength=(len(offsets) - 1) * BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def describe_sets(docs: DataFrame, key: str, text: str, levels, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, ``node`` (a hash of its set), ``minima``, ``bits`` and the ``prefix`` of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SMALL_SLICE_BYTES):
            values, offsets = ordered_sets(batch.column(text), levels.value)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sizes), HASHES), np.uint64)
            for k, seed in enumerate(_SEEDS):
                if len(full):
                    minima[full, k] = np.minimum.reduceat(mix(values ^ seed), offsets[full])
            length = np.where(sizes, sizes - -(-percent * sizes // 100) + 1, 0)
            ends = np.concatenate([[0], np.cumsum(length)])
            prefix = values[np.repeat(offsets[:-1] - ends[:-1], length) + np.arange(ends[-1])]
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(sizes), pa.array(_signs(values, offsets)),
                _lists(minima.ravel(), np.arange(len(sizes) + 1) * HASHES),
                _lists(odd_bits(values, offsets), np.arange(len(sizes) + 1) * (BITS // 64)), _lists(prefix, ends)],
                ["key", "n_shingles", "node", "minima", "bits", "prefix"])

    return docs.select(key, text).mapInArrow(
        run, f"key {docs.schema[key].dataType.simpleString()}, n_shingles long, node long, minima array<long>, bits array<long>, "
             "prefix array<long>")


def fragments(docs: DataFrame, text: str, levels) -> DataFrame:
    """The sets of ``docs`` cut at fixed places of the global order: ``node``, ``fragment``, ``grams``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SMALL_SLICE_BYTES):
            values, offsets = ordered_sets(batch.column(text), levels.value)
            part = (values >> np.uint64(55)).astype(np.int64) % FRAGMENTS
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            group = owner * FRAGMENTS + part
            order = np.argsort(group, kind="stable")
            heads = np.flatnonzero(np.diff(group[order], prepend=-1))
            first = group[order][heads]
            yield pa.RecordBatch.from_arrays([
                pa.array(_signs(values, offsets)[first // FRAGMENTS]), pa.array((first % FRAGMENTS).astype(np.int32)),
                _lists(values[order], np.append(heads, len(order)))], ["node", "fragment", "grams"])

    return docs.select(text).mapInArrow(run, "node long, fragment int, grams array<long>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, key: str, text: str, levels, percent: int) -> DataFrame:
    """Of ``pairs`` (``lo``, ``hi``: nodes) those with at least ``percent`` similarity.

    ``sets`` has each node's ``key`` (of one document), ``n_shingles`` and ``bits``.
    """
    described = sets.select("node", "n_shingles", "bits")
    apart = F.aggregate(F.zip_with("bits_lo", "bits_hi", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    pairs = materialize(
        pairs.join(described.toDF("lo", "n_lo", "bits_lo"), "lo").join(described.toDF("hi", "n_hi", "bits_hi"), "hi")
        .where((100 + percent) * apart <= (100 - percent) * (F.col("n_lo") + F.col("n_hi")))
        .select("lo", "hi", "n_lo", "n_hi"), "candidate-pairs")
    wanted = materialize(pairs.select(F.explode(F.array("lo", "hi")).alias("node")).distinct().join(sets, "node")
                         .select(F.col("key").alias("_key")), "compared-documents")
    texts = docs.select(key, text).join(checked_broadcast(wanted), F.col(key) == F.col("_key"), "left_semi")
    fragmented = materialize(fragments(texts, text, levels), "gram-fragments")
    size = pairs.agg(F.sum(F.col("n_lo") + F.col("n_hi"))).first()[0] or 0
    at_once = FRAGMENTS if size <= GRAMS_AT_ONCE else 1
    overlaps = []
    for first in range(0, FRAGMENTS, at_once):
        cut = fragmented.where(F.col("fragment").between(first, first + at_once - 1)).dropDuplicates(["node", "fragment"] if at_once > 1 else ["node"])
        left = cut.select(F.col("node").alias("lo"), "fragment", F.col("grams").alias("a"))
        right = cut.select(F.col("node").alias("hi"), "fragment", F.col("grams").alias("b"))
        overlaps.append(pairs.join(left, "lo").join(right, ["hi", "fragment"] if at_once > 1 else "hi").select(
            "lo", "hi", "n_lo", "n_hi", F.size(F.array_intersect("a", "b")).alias("common")))
    written = []
    if at_once < FRAGMENTS:  # only one fragment's shuffles are on disk
        for overlap in overlaps:
            written.append(materialize(overlap, "fragment-overlaps"))
            free_shuffles(docs.sparkSession)
    common = (functools.reduce(DataFrame.unionByName, written or overlaps).groupBy("lo", "hi", "n_lo", "n_hi")
              .agg(F.sum("common").alias("common")))
    similar = common.where(100 * F.col("common") >= percent * (F.col("n_lo") + F.col("n_hi") - F.col("common"))).select("lo", "hi")
    links = materialize(similar, "links")
    discard(pairs, wanted, fragmented, *written)
    return links


def in_several_components(grams: DataFrame) -> DataFrame:
    """The rows of ``grams`` (``gram``, ``component`` ...) whose n-gram occurs in more than one component."""
    same = Window.partitionBy("gram")
    return (grams.withColumn("_a", F.min("component").over(same)).withColumn("_b", F.max("component").over(same))
            .where("_a <> _b").drop("_a", "_b"))


def enough_left(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar if the first n-gram that they share is that of the rows ``a`` and ``b``.

    ``rest`` counts a set's n-grams from that one on.
    """
    return (100 + percent) * F.least(f"{a}rest", f"{b}rest") >= percent * (F.col(f"{a}n_shingles") + F.col(f"{b}n_shingles"))


def join_by_chance(open_grams: DataFrame, compare: Callable[[DataFrame], DataFrame], percent: int) -> tuple[list[DataFrame], DataFrame]:
    """Links found by comparing each component with a few documents that share an n-gram, and the n-grams still open.

    Every n-gram draws one of its documents, with which ``TRIES`` members of
    each other component are compared. In a large group of near copies most
    documents are similar, so a few rounds make one component of it and its
    pairs need not be drawn at all. Rounds end when one joins less than
    2 % of the components; no link depends on them.
    """
    found = []
    while True:
        drawn = open_grams.groupBy("gram").agg(F.min_by(F.struct("node", "component", "n_shingles", "rest"), F.xxhash64("gram", "node")).alias("hub"))
        others = open_grams.join(drawn, "gram").where((F.col("component") != F.col("hub.component")) & enough_left("", "hub.", percent))
        tried = top_n_per_group(others, ["component"], TRIES, [F.xxhash64("gram", "node", F.lit(len(found)))], "_try")
        links = compare(tried.select(F.least("node", "hub.node").alias("lo"), F.greatest("node", "hub.node").alias("hi")).distinct())
        found.append(links)
        of = open_grams.select("node", "component").distinct()
        joined = (links.join(of.toDF("lo", "a"), "lo").join(of.toDF("hi", "b"), "hi").where("a <> b")
                  .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct())
        centres = materialize(component_centres(joined), "joined-components")
        left = open_grams.join(centres.toDF("component", "_now"), "component", "left").withColumn(
            "component", F.coalesce("_now", "component")).drop("_now")
        before, open_before = of.select("component").distinct().count(), open_grams
        open_grams = materialize(in_several_components(left), "open-prefixes")
        discard(open_before)
        if 50 * centres.count() < before or not before:
            return found, open_grams


def pairs_across(open_grams: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``lo``, ``hi``) of nodes that share an n-gram, lie in different components and may be similar.

    Their bitmaps, folded to ``FOLDED`` integers, are compared in the join itself. A pair only counts where enough n-grams
    are left in both sets, which holds at least at the first one that similar sets share.
    """
    folded = [functools.reduce(lambda x, y: x.bitwiseXOR(y), [F.get("bits", i) for i in range(k, BITS // 64, FOLDED)]).alias(f"f{k}")
              for k in range(FOLDED)]
    by_node = open_grams.groupBy("node", "component", "n_shingles").agg(F.collect_list(F.struct("gram", "rest")).alias("grams"))
    rows = by_node.join(sets.select("node", *folded), "node").select("*", F.inline("grams")).drop("grams")
    a, b = rows.alias("a"), rows.alias("b")
    apart = functools.reduce(lambda x, y: x + y, [F.bit_count(F.col(f"a.f{k}").bitwiseXOR(F.col(f"b.f{k}"))) for k in range(FOLDED)])
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    return (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component")) & (F.col("a.node") < F.col("b.node"))
                   & enough_left("a.", "b.", percent)
                   & ((100 + percent) * apart <= (100 - percent) * total))
            .select(F.col("a.node").alias("lo"), F.col("b.node").alias("hi")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when the n-grams they share make up ``percent`` of
    all n-grams of both. ``component_id`` is the smallest key that links lead
    to. Texts without words (null, empty, blank) have no n-grams and are
    linked with nothing. Rows that repeat a key are separate documents.
    """
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(gram_frequencies(docs, text))
    described = materialize(describe_sets(docs, key, text, levels, percent), "gram-sets")
    full = described.where("n_shingles > 0")
    sets = materialize(full.groupBy("node", "n_shingles").agg(F.min("key").alias("key"), F.any_value("bits").alias("bits")),
                       "distinct-sets")

    minima = full.select("node", F.posexplode("minima").alias("hash", "minimum")).distinct()
    hubs = minima.groupBy("hash", "minimum").agg(F.min("node").alias("lo"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = (minima.join(hubs, ["hash", "minimum"]).where("lo < node").select("lo", F.col("node").alias("hi")).distinct())
    links = similar_pairs(near, sets, docs, key, text, levels, percent)
    centres = materialize(component_centres(links), "first-components")

    # Only n-grams found in several components can lead to a new link.
    nodes = sets.join(centres, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    described_nodes = full.join(nodes, ["node", "key"])
    turns = []
    for turn in range(TURNS):
        prefixes = (described_nodes.select("node", "component", "n_shingles", F.posexplode("prefix").alias("place", "gram"))
                    .where(F.pmod("gram", F.lit(TURNS)) == turn)
                    .select("node", "component", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("rest"), "gram"))
        turns.append(materialize(in_several_components(prefixes).distinct(), "open-prefixes"))
        free_shuffles(spark)
    open_grams = materialize(functools.reduce(DataFrame.unionByName, turns), "open-prefixes")
    discard(*turns)
    compare = functools.partial(similar_pairs, sets=sets, docs=docs, key=key, text=text, levels=levels, percent=percent)
    found, open_grams = join_by_chance(open_grams, compare, percent)
    more = functools.reduce(DataFrame.unionByName, found, compare(pairs_across(open_grams, sets, percent)))
    every = links.unionByName(centres.select(F.col("component").alias("lo"), F.col("node").alias("hi"))).unionByName(more).distinct()
    labels = nodes.select("node").join(component_centres(every), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    keyed = sets.select("node", "key").join(labels, "node")
    smallest = keyed.groupBy("component").agg(F.min("key").alias("component_id"))
    by_node = keyed.join(smallest, "component").select("node", "component_id")
    return described.join(by_node, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates, that of the smallest ``doc_id``.

    Rows without a ``doc_id`` belong to no group and all stay.
    """
    keyed = docs.where("doc_id is not null")
    stay = near_duplicates(keyed).where("doc_id = component_id").select("doc_id").distinct()
    return keyed.join(stay, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct 5-word n-grams of every document and its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents", ("doc_id", "text")))
