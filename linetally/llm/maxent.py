"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word given the words before it has three factors:

- its class, by a softmax over ``CLASSES`` classes,
- its slot in that class, by a softmax over the class's ``SLOTS`` slots,
- the word among all words of the slot, by their counts in the corpus.

Class and slot depend on hash buckets: which word came before, which two words
came before, and which word came two places before (a skip). A bucket's weights
are set by one update from zero, whose gradient needs no model: what follows the
bucket in all training texts, held against what word frequencies alone would
have follow it. How far to trust buckets that were seen as often is then learned
by further gradient updates on training documents kept out of those counts. All
gradients are sums over the tasks, so the model doesn't depend on how the texts
are split.

The number of buckets grows with the vocabulary. Word counts come from all
training documents and are joined, not shipped; only the counts of the
``FREQUENT`` most frequent words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import hash_runs, lower_ascii, mix, slices, text_buffer, word_spans
from linetally.session import materialize
from linetally.sources.tables import read_table

CLASSES = 32
SLOTS = 32
CONTEXTS = 3
FREQUENT = 100_000
SMOOTHING = 0.1
# A bucket's counts are read as if it had been seen this much more often, followed as word frequencies have it.
PRIOR = 40.0
LEVELS = 24  # buckets seen about 2**k times share one trust
# One in so many training documents is kept for learning trust. Updates end when
# one raises these documents' mean log-probability per token by less than
# LEAST_RISE, and after UPDATES at the latest: followers that never vary would
# be trusted ever more.
JUDGING = 64
LEAST_RISE = 0.002
UPDATES = 8
STEP_TOKENS = 1 << 15
PARTS = 64  # the counts of all buckets are summed in so many parts, spread over tasks

END = np.uint64(0x2545F4914F6CDD1D)  # the token that closes every text


class Tokens(NamedTuple):
    words: np.ndarray  # hash of every token
    contexts: np.ndarray  # hash bucket per kind of context
    texts: np.ndarray  # offsets of each text


def bucket_count(distinct: float) -> int:
    """Buckets per kind of context for a vocabulary of ``distinct`` words: at most 16 times its root, a power of two.

    The model is shipped to every task, so it must grow more slowly than the
    text: a billion distinct words make about 200 MB of weights.
    """
    return 1 << int(np.log2(16 * np.sqrt(max(distinct, 1))))


def tokens(texts: pa.Array, buckets: int = 0) -> Tokens:
    """Hashed words of every text, each closed by an end token; with their contexts if ``buckets`` is given."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    bounds = bounds + np.arange(len(bounds))
    words = np.full(bounds[-1], END, np.uint64)
    inner = np.ones(len(words), bool)
    inner[bounds[1:] - 1] = False
    words[inner] = hash_runs(lower_ascii(data), starts, ends)
    if not buckets:
        return Tokens(words, np.empty((CONTEXTS, 0), np.int32), bounds)
    before = np.concatenate([[END], words[:-1]])
    before[bounds[:-1][bounds[:-1] < len(words)]] = END
    earlier = np.concatenate([[END], before[:-1]])
    earlier[bounds[:-1][bounds[:-1] < len(words)]] = END
    keys = [mix(before + np.uint64(1)), mix(before * np.uint64(31) + earlier), mix(earlier + np.uint64(2))]
    return Tokens(words, np.stack([(k >> np.uint64(40)).astype(np.int32) & (buckets - 1) for k in keys]), bounds)


def places(words: np.ndarray) -> np.ndarray:
    """Class and slot of each word as one number."""
    return (words >> np.uint64(20)).astype(np.int64) & (CLASSES * SLOTS - 1)


class Model(NamedTuple):
    class_weights: np.ndarray  # kind of context, bucket, class
    slot_weights: np.ndarray  # kind of context, bucket mixed with the class, slot
    class_bias: np.ndarray
    slot_bias: np.ndarray  # class, slot

    @property
    def buckets(self) -> int:
        return self.class_weights.shape[1]


def _in_class(contexts: np.ndarray, classes: np.ndarray, buckets: int) -> np.ndarray:
    """Slot buckets of contexts. Within one class, no two contexts share a bucket."""
    return (contexts * 37 + classes.astype(np.int32) * 1009) & (buckets - 1)


def _both(model: Model, contexts: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unnormalised log-odds of the classes and of the slots in each token's class."""
    classes = place // SLOTS
    inner = _in_class(contexts, classes, model.buckets)
    first = model.class_weights[0].take(contexts[0], axis=0)
    second = model.slot_weights[0].take(inner[0], axis=0)
    for k in range(1, CONTEXTS):
        first += model.class_weights[k].take(contexts[k], axis=0)
        second += model.slot_weights[k].take(inner[k], axis=0)
    first += model.class_bias
    second += model.slot_bias.take(classes, axis=0)
    return first, second


def log_places(model: Model, t: Tokens) -> np.ndarray:
    """Natural log-probability of every token's class and slot."""
    place = places(t.words)
    out = np.empty(len(place))
    for a in range(0, len(place), STEP_TOKENS):
        at = slice(a, a + STEP_TOKENS)
        first, second = _both(model, t.contexts[:, at], place[at])
        rows = np.arange(len(first))
        out[at] = first[rows, place[at] // SLOTS] + second[rows, place[at] % SLOTS]
        out[at] -= np.log(np.exp(first, out=first).sum(1)) + np.log(np.exp(second, out=second).sum(1))
    return out


def follower_counts(docs: DataFrame, buckets: int, text: str) -> np.ndarray:
    """How often each class, and each slot, follows each bucket: (class or slot, kind of context, bucket, which one)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((2, CONTEXTS, buckets * CLASSES), np.float32)
        for batch in slices(batches, text):
            t = tokens(batch.column(text), buckets)
            classes, slots = np.divmod(places(t.words), SLOTS)
            inner = _in_class(t.contexts, classes, buckets)
            for k in range(CONTEXTS):
                out[0, k] += np.bincount(t.contexts[k] * np.int64(CLASSES) + classes, minlength=out.shape[2])
                out[1, k] += np.bincount(inner[k] * np.int64(SLOTS) + slots, minlength=out.shape[2])
        yield pa.record_batch({"part": np.arange(PARTS), "counts": pa.array([x.tobytes() for x in out.reshape(PARTS, -1)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), np.float32)
                sums[part] = sums[part] + counts if part in sums else counts.copy()
        yield pa.record_batch({"part": pa.array(sums, pa.int64()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "part long, counts binary"
    sums = docs.select(text).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    flat = np.frombuffer(b"".join(r["counts"] for r in sorted(sums)), np.float32) if sums else np.zeros(2 * CONTEXTS * buckets * CLASSES, np.float32)
    return flat.reshape(2, CONTEXTS, buckets, CLASSES)


def first_update(counts: np.ndarray, class_bias: np.ndarray, slot_bias: np.ndarray) -> Model:
    """Weights by one update from zero: the log-ratio of observed followers to those that the biases expect."""
    buckets = np.arange(counts.shape[2], dtype=np.int32)
    expected = np.zeros_like(counts)
    expected[0] = counts[0].sum(2, keepdims=True) * np.exp(class_bias)
    for c in range(CLASSES):
        expected[1][:, _in_class(buckets, np.array(c), len(buckets))] += counts[0][:, :, c:c + 1] * np.exp(slot_bias[c])
    prior = (PRIOR * np.exp(class_bias), np.float32(PRIOR / SLOTS))
    return Model(*(np.log((counts[i] + prior[i]) / (expected[i] + prior[i])) for i in (0, 1)), class_bias, slot_bias)


def scaled(model: Model, levels: np.ndarray, trust: np.ndarray) -> Model:
    """The model with every bucket's weights times the trust in buckets of its level."""
    by_bucket = np.stack([[trust[i, k].take(levels[i, k]) for k in range(CONTEXTS)] for i in (0, 1)]).astype(np.float32)
    return model._replace(class_weights=model.class_weights * by_bucket[0][:, :, None],
                          slot_weights=model.slot_weights * by_bucket[1][:, :, None])


def trust_gradient(model: Model, levels: np.ndarray, trust: np.ndarray, t: Tokens) -> tuple[np.ndarray, float]:
    """First and second derivatives of the log-likelihood of ``t`` by every trust, and that log-likelihood."""
    out, total = np.zeros((2, *trust.shape)), 0.0
    place = places(t.words)
    for a in range(0, len(place), STEP_TOKENS):
        classes, slots = np.divmod(place[a:a + STEP_TOKENS], SLOTS)
        contexts = t.contexts[:, a:a + STEP_TOKENS]
        rows = np.arange(len(classes))
        for i, weights, buckets, target, bias in (
                (0, model.class_weights, contexts, classes, model.class_bias),
                (1, model.slot_weights, _in_class(contexts, classes, model.buckets), slots, model.slot_bias.take(classes, axis=0))):
            level = [levels[i, k].take(buckets[k]) for k in range(CONTEXTS)]
            parts = [weights[k].take(buckets[k], axis=0) for k in range(CONTEXTS)]
            odds = bias + sum(trust[i, k].take(level[k])[:, None] * parts[k] for k in range(CONTEXTS))
            chance = np.exp(odds)
            norm = chance.sum(1, keepdims=True)
            chance /= norm
            total += float((odds[rows, target] - np.log(norm[:, 0])).sum())
            for k, part in enumerate(parts):
                mean = (chance * part).sum(1)
                out[0, i, k] += np.bincount(level[k], part[rows, target] - mean, LEVELS)
                out[1, i, k] += np.bincount(level[k], (chance * part * part).sum(1) - mean * mean, LEVELS)
    return out, total


def train(docs: DataFrame, place_counts: np.ndarray, buckets: int, text: str = "text") -> Model:
    """Train on ``docs``; ``place_counts`` has the tokens of every class and slot.

    If no document falls to those kept for learning trust, as in tables of a
    few rows, all buckets are trusted by half.
    """
    totals = place_counts.reshape(CLASSES, SLOTS) + 1.0
    judging = F.coalesce(F.xxhash64(text) % JUDGING == 0, F.lit(False))
    counts = follower_counts(docs.where(~judging), buckets, text)
    model = first_update(counts, np.log(totals.sum(1) / totals.sum()).astype(np.float32),
                         np.log(totals / totals.sum(1, keepdims=True)).astype(np.float32))
    levels = np.minimum(np.log2(1 + counts.sum(3)), LEVELS - 1).astype(np.int8)
    judges = materialize(docs.where(judging).select(text), "trust-texts")
    shared = docs.sparkSession.sparkContext.broadcast((model, levels))
    trust, best, reached = np.full((2, CONTEXTS, LEVELS), 0.5), None, -np.inf
    for _ in range(UPDATES):
        def derive(batches: Iterator[pa.RecordBatch], trust: np.ndarray = trust) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                t = tokens(batch.column(text), buckets)
                derivatives, total = trust_gradient(*shared.value, trust, t)
                values = np.concatenate([derivatives.ravel(), [total, len(t.words)]])
                yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

        sums = dict(judges.mapInArrow(derive, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect())
        if not sums:
            return scaled(model, levels, trust)
        *derivatives, total, n = (sums[i] for i in range(len(sums)))
        risen, best, reached = total / n - reached, *((trust, total / n) if total / n > reached else (best, reached))
        if risen < LEAST_RISE:
            break
        slope, curve = np.reshape(derivatives, (2, *trust.shape))
        trust = trust + slope / (CONTEXTS * curve + 10)  # the kinds of context move together, so each goes a part of the way
    return scaled(model, levels, best)


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (a hash) and ``n`` for every token of ``docs``; each task counts before shuffling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = np.sort(tokens(batch.column(text)).words)
            heads = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            yield pa.record_batch({"word": words[heads].view(np.int64), "n": np.diff(np.append(heads, len(words)))})

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of a smoothed unigram model, both learned from ``training``. Null and
    empty texts are one end token. Input columns named like the results are
    replaced; rows that repeat are scored each.
    """
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in results]
    spark = docs.sparkSession
    counts = materialize(word_counts(training, text), "word-counts")
    place = (F.shiftrightunsigned("word", 20).bitwiseAND(F.lit(CLASSES * SLOTS - 1))).alias("place")
    by_place = {r["place"]: r for r in counts.groupBy(place).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    sums = np.array([[by_place[p][c] if p in by_place else 0 for p in range(CLASSES * SLOTS)] for c in ("n", "v")], np.float64)
    total, distinct = sums.sum(1)
    model = train(training, sums[0], bucket_count(distinct), text)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((
        model, np.log10(sums[0] + SMOOTHING * (sums[1] + 1)), frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, place_totals, known, known_counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, text):
            t = tokens(batch.column(text), learned.buckets)
            part = log_places(learned, t) / np.log(10) - place_totals[places(t.words)]
            words = t.words.view(np.int64)
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            hit = known[at] == words if len(known) else np.zeros(len(words), bool)
            logs = np.zeros(len(words))
            logs[hit] = np.log10(known_counts[at[hit]] + SMOOTHING)
            rare = np.concatenate([[0], np.cumsum(~hit)])[t.texts]
            heads = t.texts[:-1]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(f.name) for f in kept), pa.array(row + np.arange(len(heads))), pa.array(np.diff(t.texts)),
                pa.array(np.add.reduceat(hit.astype(np.int64), heads)), pa.array(np.add.reduceat(logs, heads)),
                pa.array(np.add.reduceat(part, heads)),
                pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words[~hit]))],
                [*(f.name for f in kept), "_row", "n_tokens", "_known", "_logs", "_places", "_rare"])
            row += len(heads)

    schema = T.StructType([*kept, *(T.StructField(name, T.LongType()) for name in ("_row", "n_tokens", "_known")),
                           T.StructField("_logs", T.DoubleType()), T.StructField("_places", T.DoubleType()),
                           T.StructField("_rare", T.ArrayType(T.LongType()))])
    scored = materialize(docs.select(*(f.name for f in kept), text).mapInArrow(run, schema), "text-scores")
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
            .groupBy("_row").agg(F.count("n").alias("_more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_rest")))
    logs = F.col("_logs") + F.coalesce("_rest", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *(f.name for f in kept), "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (logs + F.col("_places")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document. A tenth, by a checksum of the id, is held out from training."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
