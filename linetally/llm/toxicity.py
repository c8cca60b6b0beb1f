"""Toxicity scores from a small convolutional text classifier.

Words are hashed, whole and by their beginnings, into one table of embeddings.
Filters of several widths slide over a document's words, each filter's largest
response is kept, and a logistic layer turns the responses into a score. All
labelled documents are learned from, whole: tasks train copies of the model on
their own documents, and the copies are averaged after each pass.

The point at which a text counts as toxic differs by language, so it is set
apart for each language, guessed from the letters of the text, and scores are
shifted to make it 0.7 everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import hash_runs, lower_ascii, slices, text_buffer, word_spans
from linetally.operators.joins import checked_broadcast
from linetally.session import discard, materialize
from linetally.sources.tables import read_table

THRESHOLD = 0.7

PASSES = 3
REPEATS = 2  # of each slice of documents within a pass
TASK_DOCUMENTS = 2000  # a copy of the model learns from at least about so many
JUDGES = 5  # one in so many labelled documents sets thresholds, the others set weights
PARTS = 16  # in which vectors of all tasks are added up

BUCKETS = 1 << 17
WIDTH = 8
FILTERS = 6  # of each window size
WINDOWS = (1, 2, 3)
BEGINNINGS = (4, 6)  # bytes

# Letters that tell languages apart; a text without any is taken for English.
LETTERS = {"de": "äöüß", "es": "ñíóú¿¡", "fr": "èêçàùœ"}


class Words(NamedTuple):
    buckets: np.ndarray  # word, kind of hash
    texts: np.ndarray  # offsets of each text


def hashed_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Hashed words of all texts, and each text's guessed language."""
    data, offsets = text_buffer(texts)
    data = lower_ascii(data)
    starts, ends, bounds = word_spans(data, offsets)
    hashes = [hash_runs(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in BEGINNINGS]
    hashes.append(hash_runs(data, starts, ends))
    counts = []
    for letters in LETTERS.values():
        hit = np.zeros(len(data) + 1, np.int32)
        for letter in letters:
            a, b = letter.encode()
            hit[1:-1] |= (data[:-1] == a) & (data[1:] == b)
        total = np.cumsum(hit)
        counts.append(total[offsets[1:]] - total[offsets[:-1]])
    counts = np.stack(counts)
    language = np.where(counts.max(0) > 0, counts.argmax(0) + 1, 0)
    return Words((np.stack(hashes, 1) % np.uint64(BUCKETS)).astype(np.int32), bounds), language


class Model(NamedTuple):
    embeddings: np.ndarray  # bucket, WIDTH
    filters: np.ndarray  # window size, place in it, WIDTH, FILTERS
    output: np.ndarray  # responses
    bias: np.ndarray  # one number
    shifts: np.ndarray  # by language


def responses(model: Model, words: Words, places: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter in every text (at least 0), and, with ``places``, the word where it begins (else -1)."""
    count = len(words.texts) - 1
    best = np.zeros((count, len(WINDOWS) * FILTERS), np.float32)
    where = np.full(best.shape, -1, np.int64)
    n = len(words.buckets)
    full = np.flatnonzero(np.diff(words.texts))
    if not n:
        return best, where
    vectors = model.embeddings[words.buckets[:, 0]]
    for k in range(1, words.buckets.shape[1]):
        vectors += model.embeddings[words.buckets[:, k]]
    text_of = np.repeat(np.arange(count), np.diff(words.texts))
    for i, size in enumerate(WINDOWS):
        out = vectors @ model.filters[i, 0]
        for j in range(1, size):  # windows reach past a text's end into blanks
            same = text_of[j:] == text_of[:-j]
            out[:-j] += (vectors[j:] @ model.filters[i, j]) * same[:, None]
        top = np.maximum.reduceat(out, words.texts[full], axis=0)
        at = slice(i * FILTERS, (i + 1) * FILTERS)
        best[full, at] = np.maximum(top, 0)
        if places:
            hits = out == np.repeat(top, np.diff(words.texts)[full], axis=0)
            for f in range(FILTERS):
                found = np.flatnonzero(hits[:, f])
                owners, first = np.unique(text_of[found], return_index=True)
                where[owners, i * FILTERS + f] = found[first]
    where[best <= 0] = -1
    return best, where


def log_odds(model: Model, words: Words) -> np.ndarray:
    return responses(model, words, places=False)[0] @ model.output + model.bias[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _part(words: Words, rows: np.ndarray) -> Words:
    sizes = np.diff(words.texts)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(ends[-1]) + np.repeat(words.texts[rows] - ends[:-1], sizes)
    return Words(words.buckets[places], ends)


def learn(model: Model, words: Words, labels: np.ndarray, pace: float, rng: np.random.Generator, batch: int = 64) -> None:
    """Update ``model`` by every document once, ``batch`` at a time in random order."""
    rows = rng.permutation(len(labels))
    for at in range(0, len(rows), batch):
        some = rows[at:at + batch]
        part = _part(words, some)
        best, where = responses(model, part)
        error = ((labels[some] - _sigmoid(best @ model.output + model.bias[0])) / math.sqrt(len(some))).astype(np.float32)
        inner = error[:, None] * model.output * (best > 0)
        model.output[:] += pace * (error @ best)
        model.bias[0] += pace * error.sum()
        for i, size in enumerate(WINDOWS):
            for f in range(FILTERS):
                c = i * FILTERS + f
                texts = np.flatnonzero(where[:, c] >= 0)
                for j in range(size):
                    place = where[texts, c] + j
                    ok = place < part.texts[texts + 1]
                    buckets, push = part.buckets[place[ok]], inner[texts[ok], c]
                    vector = model.embeddings[buckets].sum(1)
                    change = pace * push[:, None] * model.filters[i, j, :, f]
                    model.filters[i, j, :, f] += pace * (push @ vector)
                    for k in range(buckets.shape[1]):
                        np.add.at(model.embeddings, buckets[:, k], change)


def best_threshold(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap below the cut with the highest F1; ``clean`` and ``toxic`` count the texts of each distinct score."""
    if not clean.sum() or not toxic.sum():
        return 0.0
    order = np.argsort(-scores)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (hits + np.cumsum(clean[order]) + toxic.sum())
    at = int(f1.argmax())
    return float((scores[order[at]] + scores[order[min(at + 1, len(order) - 1)]]) / 2)


def summed(texts: DataFrame, vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over tasks of the ``vector`` that each makes of its rows. Tasks add up the parts, so the driver gets one vector."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.array_split(vector(batches).astype(np.float32), PARTS)
        yield pa.record_batch({"part": np.arange(PARTS), "numbers": pa.array([x.tobytes() for x in parts], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                sums[part] = sums.get(part, 0) + np.frombuffer(numbers.as_buffer(), np.float32).astype(np.float64)
        yield pa.record_batch({"part": pa.array(sums, pa.int64()), "numbers": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "part long, numbers binary"
    rows = texts.mapInArrow(make, schema).repartition("part").mapInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r["numbers"] for r in sorted(rows)), np.float64) if rows else np.zeros(size)


def first_model(texts: DataFrame, seed: int = 7) -> Model:
    """A model whose embeddings say how much more often a bucket occurs in toxic texts than in others.

    Training then refines word evidence rather than finding it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros((2, BUCKETS + 1))  # the last one counts the texts
        for batch in slices(batches):
            words, _ = hashed_words(batch.column("text"))
            labels = batch.column("toxic").to_numpy()
            seen[:, -1] += np.bincount(labels, minlength=2)
            text_of = np.repeat(np.arange(len(labels)), np.diff(words.texts))
            for k in range(words.buckets.shape[1]):
                pairs = np.unique(text_of * np.int64(BUCKETS) + words.buckets[:, k])
                for label in (0, 1):
                    seen[label, :-1] += np.bincount(pairs[labels[pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
        return seen.ravel()

    seen = summed(texts, count, 2 * (BUCKETS + 1)).reshape(2, -1)
    totals, seen = np.maximum(seen[:, -1], 1), seen[:, :-1]
    odds = np.log((seen[1] + 0.5) / totals[1]) - np.log((seen[0] + 0.5) / totals[0])
    odds[seen[0] + seen[1] < 5] = 0
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.02, (BUCKETS, WIDTH)).astype(np.float32)
    embeddings[:, 0] = np.clip(odds, -3, 3) / 3
    filters = rng.normal(0, 0.2, (len(WINDOWS), max(WINDOWS), WIDTH, FILTERS)).astype(np.float32)
    filters[:, :, 0] = np.abs(filters[:, :, 0]) + 0.3
    return Model(embeddings, filters, np.full(len(WINDOWS) * FILTERS, 0.3, np.float32), np.array([-2.0], np.float32),
                 np.zeros(len(LETTERS) + 1))


def next_model(texts: DataFrame, model: Model, number: int, rate: float = 0.05) -> Model:
    """The model after pass ``number`` over ``texts``: the mean change of all tasks' copies, weighted by their documents.

    A bucket's change is the mean over the tasks that changed it, so words that few tasks meet are learned as fast.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def change(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        old = shared.value
        new, count = Model(*(x.copy() for x in old)), 0
        rng = np.random.default_rng((number, TaskContext.get().partitionId()))
        for batch in slices(batches):
            words, _ = hashed_words(batch.column("text"))
            count += batch.num_rows
            for repeat in range(REPEATS):
                learn(new, words, batch.column("toxic").to_numpy(), rate / (1 + number * REPEATS + repeat), rng)
        moved = new.embeddings - old.embeddings
        return count * np.concatenate([moved.ravel(), moved.any(1), *((a - b).ravel() for a, b in zip(new[1:4], old[1:4])), [1]])

    sizes = [model.embeddings.size, BUCKETS, *(x.size for x in model[1:4]), 1]
    moved, weights, *others, total = np.split(summed(texts, change, sum(sizes)), np.cumsum(sizes)[:-1])
    changes = [moved.reshape(BUCKETS, WIDTH) / np.maximum(weights, 1)[:, None], *(x / max(total[0], 1) for x in others)]
    return Model(*((x + c.reshape(x.shape)).astype(np.float32) for x, c in zip(model, changes)), model.shifts)


def thresholds(texts: DataFrame, model: Model) -> np.ndarray:
    """The log-odds from which a text of each language counts as toxic, by all of ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, language = hashed_words(batch.column("text"))
            odds = np.clip(log_odds(shared.value, words), -30, 30)
            yield pa.record_batch({"language": language.astype(np.int64), "toxic": batch.column("toxic"),
                                   "odds": np.rint(odds * 1000).astype(np.int64)})

    counts = (texts.mapInArrow(score, "language long, toxic int, odds long").groupBy("language", "odds")
              .agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect())
    language, odds, clean, toxic = np.array(counts, np.int64).reshape(-1, 4).T
    scores, place = np.unique(odds, return_inverse=True)
    common = best_threshold(scores / 1000, np.bincount(place, clean), np.bincount(place, toxic))
    own = [language == code for code in range(len(LETTERS) + 1)]
    return np.array([best_threshold(odds[at] / 1000, clean[at], toxic[at]) if min(clean[at].sum(), toxic[at].sum()) >= 20 else common
                     for at in own])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on all labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; rows without a label are left out.
    One in ``JUDGES`` documents, by a hash of the key, sets each language's threshold, the others set the weights.
    """
    known = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .where("toxic in (0, 1)"))
    judging = F.pmod(F.xxhash64("doc_id"), F.lit(JUDGES)) == 0
    texts = materialize(docs.join(checked_broadcast(known), "doc_id").select("toxic", judging.alias("judging"), "text"), "labelled-texts")
    learning = texts.where("not judging").select("toxic", "text")
    classes = [r["count"] for r in learning.groupBy("toxic").count().collect()]
    learning = learning.coalesce(max(1, sum(classes) // TASK_DOCUMENTS))
    model = first_model(learning)
    for number in range(PASSES if len(classes) > 1 else 0):
        model = next_model(learning, model, number)
    model = model._replace(shifts=thresholds(texts.where("judging").select("toxic", "text"), model))
    discard(texts)
    return model


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1); texts score 0.7 or more if taken for toxic.

    Only the text counts. Null and empty texts have no evidence and get the
    model's lowest score. An input column named ``score`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text, "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at_threshold = math.log(THRESHOLD / (1 - THRESHOLD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, language = hashed_words(batch.column(text))
            odds = log_odds(shared.value, words) - shared.value.shifts[language] + at_threshold
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(_sigmoid(odds.astype(np.float64)))],
                                             [*(f.name for f in kept), "score"])

    return docs.select(*(f.name for f in kept), text).mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the documents, by a checksum of their id, is never learned from."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out), read_table(spark, data_dir, "labels", ("doc_id", "toxic")).where(~held_out))
    return score_toxicity(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
