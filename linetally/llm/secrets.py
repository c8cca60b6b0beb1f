"""Finding secrets: fixed patterns, and a conditional random field for the rest.

The patterns always count. The field tags every word as the begin of a secret,
inside one, or outside, from the shape of the word and its neighbours, the
neighbouring words and how much of the file looks like code or keys. It is
trained on words that the patterns mark in a bounded sample of documents. Half
of its lessons hide the words, so it also recognises secrets whose
announcement no pattern knows by how their letters and digits mix.

Decoding is exact Viterbi. A word whose score for "outside" exceeds the others
by more than all transitions could win back is outside on every best path, so
paths are only searched in the stretches between such words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import SMALL_SLICE_BYTES, hash_runs, lower_ascii, slices, text_buffer, word_spans
from linetally.llm.columns import carrying_others
from linetally.operators.ordering import top_n_per_group
from linetally.sources.tables import read_table

# A value assigned to a telling name, a cloud access key, a long hex digest:
# pattern, group whose length counts, least length.
ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (re.compile(ASSIGNED, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*PATTERNS, "model")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

# The field learns from at most so many documents with a pattern match, and as
# many without.
SAMPLE_DOCUMENTS = 1500
STRETCH = 16  # words in a training sequence
STRETCHES = 2  # at most so many sequences around matches, and so many elsewhere, from one text
SEQUENCE_TYPES = (pa.int64(), pa.binary(), pa.binary())

OUTSIDE, BEGIN, INSIDE = range(3)
_HASHED = 1 << 12
_SHAPES = 1 << 11

# Feature numbers by kind: the word's shape, its beginning, the words around it,
# their shapes, and the file. The last number of a neighbour's kind means none;
# where words are hidden in training, all but the last two kinds have it.
_SIZES = (_SHAPES + 1, _HASHED + 1, _HASHED + 1, _HASHED + 1, _SHAPES + 1, _SHAPES + 1, 16, 32)
_STARTS = np.cumsum([0, *_SIZES[:-1]])
KINDS_OF_FEATURES, FEATURES = len(_SIZES), sum(_SIZES)
HIDDEN = {kind: int(_STARTS[kind]) + _SIZES[kind] - 1 for kind in range(6)}


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all pattern matches, leftmost and without overlap within a kind."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def _secret_values(text: str) -> list[tuple[int, int]]:
    """Start and end of what is secret in each match: an assignment's value without its name."""
    return [m.span(group) for pattern, group, least in PATTERNS.values() for m in pattern.finditer(text)
            if m.end(group) - m.start(group) >= least]


def texts_to_search(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts in which a pattern can match at all: those with a colon or equals sign, AKIA, or 24 hex digits in a row."""
    hits = [np.flatnonzero((data == ord(":")) | (data == ord("=")))]
    hits.append(np.array([m.start() for m in re.finditer(b"AKIA", data.tobytes())], np.int64))
    run = ((data >= ord("0")) & (data <= ord("9"))) | ((data >= ord("a")) & (data <= ord("f")))
    for more in (1, 2, 4, 8, 8):  # runs of 2, 4, 8, 16 and 24
        run = run[:-more] & run[more:]
    hits.append(np.flatnonzero(run))
    return np.unique(np.searchsorted(offsets, np.concatenate(hits), side="right") - 1)


_CLASS = np.zeros(256, np.uint8)
for _c in range(256):
    _CLASS[_c] = 0 if 97 <= _c <= 122 or _c >= 128 else 1 if 65 <= _c <= 90 else 2 if 48 <= _c <= 57 else 3


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Feature numbers of every word, one row per kind of feature."""
    n = len(starts)
    if not n:
        return np.zeros((KINDS_OF_FEATURES, 0), np.int64)
    lengths = ends - starts
    kinds = _CLASS[data]
    edges = np.stack([starts, ends], 1).ravel()
    if edges[-1] == len(data):
        edges = edges[:-1]
    upper, digit, sign = (np.add.reduceat((kinds == k).astype(np.int32), edges)[::2] for k in (1, 2, 3))
    lower = lengths - upper - digit - sign
    turns = np.zeros(len(data), np.int32)
    turns[1:] = ((kinds[1:] == 2) & (kinds[:-1] < 2)) | ((kinds[1:] < 2) & (kinds[:-1] == 2))
    turns[starts] = 0
    mixed = np.minimum(np.add.reduceat(turns, edges)[::2], 7) << 2 | np.minimum(lengths // 8, 2)
    size = np.minimum(np.log2(lengths + 1) * 2, 15).astype(np.int64)
    share = np.minimum(4 * digit // lengths, 3)
    shape = size << 7 | share << 5 | (lower > 0) << 4 | (upper > 1) << 3 | (digit > 0) << 2 | np.minimum(sign, 3)
    lowered = lower_ascii(data)
    own = (hash_runs(lowered, starts, np.minimum(ends, starts + 4)) % np.uint64(_HASHED)).astype(np.int64)
    word = (hash_runs(lowered, starts, ends) % np.uint64(_HASHED)).astype(np.int64)
    first = np.zeros(n + 1, bool)
    first[texts] = True

    def moved(values: np.ndarray, by: int, missing: int) -> np.ndarray:
        out = np.full(n, missing, np.int64)
        if by > 0:
            out[1:] = np.where(first[1:-1], missing, values[:-1])
        else:
            out[:-1] = np.where(first[1:-1], missing, values[1:])
        return out

    counts = np.diff(texts)
    odd = np.add.reduceat(np.append((digit > 0) | (sign > 1), 0), texts[:-1]) * (counts > 0)
    file = np.repeat(np.minimum(16 * odd // np.maximum(counts, 1), 15), counts)
    blocks = [shape, own, moved(word, 1, _HASHED), moved(word, -1, _HASHED), moved(shape, 1, _SHAPES), moved(shape, -1, _SHAPES), file, mixed]
    return np.stack(blocks) + _STARTS[:, None]


class Field(NamedTuple):
    weights: np.ndarray  # feature, tag
    moves: np.ndarray  # tag, next tag


def fit(features: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.4, decay: float = 1e-4) -> Field:
    """Maximum likelihood by gradient ascent over sequences of equal length.

    ``features`` is (kind, sequence, place), ``tags`` (sequence, place).
    """
    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    if not tags.size:
        weights[:, OUTSIDE] = 1.0
        return Field(weights, moves)
    count, length = tags.shape
    gold = np.eye(3)[tags]
    gold_moves = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    flat = features.reshape(len(features), -1)
    past_w, past_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        scores = weights[flat].sum(0).reshape(count, length, 3)
        step = np.exp(moves)
        peak = np.exp(scores - scores.max(2, keepdims=True))
        forward, backward = np.empty_like(peak), np.ones_like(peak)
        forward[:, 0] = peak[:, 0] / peak[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            a = (forward[:, t - 1] @ step) * peak[:, t]
            forward[:, t] = a / a.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            b = (backward[:, t + 1] * peak[:, t + 1]) @ step.T
            backward[:, t] = b / b.sum(1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(2, keepdims=True)
        pairs = forward[:, :-1, :, None] * step * (backward * peak)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        miss = ((gold - chance) / count).reshape(-1, 3)
        up_w = np.stack([np.bincount(flat.ravel(), np.tile(miss[:, k], len(flat)), FEATURES) for k in range(3)], 1) - decay * weights
        up_m = (gold_moves - pairs.sum((0, 1))) / count - decay * moves
        past_w += up_w ** 2
        past_m += up_m ** 2
        weights += rate * up_w / np.sqrt(past_w)
        moves += rate * up_m / np.sqrt(past_m)
    return Field(weights, moves)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tags of one stretch that lies between outside words."""
    best, back = scores[0] + moves[OUTSIDE], []
    for s in scores[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(0))
        best = ways.max(0) + s
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for b in reversed(back):
        tags.append(int(b[tags[-1]]))
    return np.array(tags[::-1])


def tag_words(field: Field, features: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The tag of every word; texts are tagged separately."""
    scores = sum(field.weights[f] for f in features)
    tags = np.zeros(features.shape[1], np.int64)
    reach = 2 * (field.moves.max() - field.moves.min())
    open_words = np.flatnonzero(scores[:, 0] - np.maximum(scores[:, 1], scores[:, 2]) <= reach)
    if len(open_words):
        new = np.flatnonzero((np.diff(open_words) > 1) | np.isin(open_words[1:], texts)) + 1
        for stretch in np.split(open_words, new):
            tags[stretch] = viterbi(scores[stretch], field.moves)
    return tags


def _hidden(features: np.ndarray) -> np.ndarray:
    """``features`` with the words hidden: only the kind of file and how letters and digits mix are left."""
    out = features.copy()
    for kind, missing in HIDDEN.items():
        out[kind] = missing
    return out


def _sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Training sequences by text: features and tags of stretches around some matched words and elsewhere.

    A stretch around a match comes twice, the second time with the words
    hidden, so that the field must also tell a secret by its looks where
    neither its beginning nor the word before it is known.
    """
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    features = word_features(data, starts, ends, bounds)
    tags = np.zeros(len(starts), np.int64)
    for i in texts_to_search(data, offsets).tolist():
        text = texts[i].as_py() or ""
        for start, end in _secret_values(text):
            a = offsets[i] + len(text[:start].encode())
            b = a + len(text[start:end].encode())
            first, last = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)
            tags[first:last] = INSIDE
            tags[first:first + 1] = BEGIN
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        usable = b - a - STRETCH
        if usable < 0:
            continue
        matched = np.flatnonzero(tags[a:b] == BEGIN)
        matched = matched[np.linspace(0, len(matched) - 1, min(len(matched), STRETCHES)).astype(np.int64)]
        near = np.clip(matched - STRETCH // 2, 0, usable)
        plain = np.linspace(0, usable, STRETCHES).astype(np.int64)
        places = a + np.concatenate([near, plain])[:, None] + np.arange(STRETCH)
        own = features[:, places]
        yield i, np.concatenate([own, _hidden(own)], axis=1), np.concatenate([tags[places]] * 2)


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", bound: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit the field on about ``bound`` documents with a pattern match and as many without, chosen by a hash.

    Texts of any length take part, each with at most ``2 * STRETCHES``
    stretches. Tasks cut them out, so no text reaches the driver. Equal rows
    count as one.
    """
    marked = F.coalesce(F.col(text).rlike("(?i)" + ASSIGNED + "|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"), F.lit(False))
    hashed = docs.select(F.xxhash64(key, text).alias("h"), marked.alias("marked"), F.col(text).alias("text"))
    first = top_n_per_group(hashed.select("marked", "h").distinct(), ["marked"], bound, [F.col("h").asc()])
    chosen = F.lit(False)
    for row in first.groupBy("marked").agg(F.max("h").alias("last")).collect():  # at most two rows
        chosen |= (F.col("marked") == row["marked"]) & (F.col("h") <= row["last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            rows = [(batch.column("h")[i].as_py(), f.astype(np.int32).tobytes(), t.astype(np.int8).tobytes())
                    for i, f, t in _sequences(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), SEQUENCE_TYPES)] if rows
                                             else [pa.array([], k) for k in SEQUENCE_TYPES], ["h", "features", "tags"])

    cut = hashed.where(chosen).select("h", "text").mapInArrow(run, "h long, features binary, tags binary")
    table = cut.groupBy("h").agg(F.first("features").alias("features"), F.first("tags").alias("tags")).toArrow().sort_by("h")
    features = [np.frombuffer(f.as_py(), np.int32).reshape(KINDS_OF_FEATURES, -1, STRETCH) for f in table.column("features")]
    tags = [np.frombuffer(t.as_py(), np.int8).reshape(-1, STRETCH) for t in table.column("tags")]
    if not tags:
        return fit(np.zeros((KINDS_OF_FEATURES, 0, STRETCH), np.int64), np.zeros((0, STRETCH), np.int64))
    return fit(np.concatenate(features, axis=1), np.concatenate(tags).astype(np.int64))


def tagged_slices(field: Field, batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple]:
    """The batches in slices, each with its bytes, its words and their tags; memory is bounded by the slice, not the batch."""
    for batch in slices(batches, text, SMALL_SLICE_BYTES):
        buffer = text_buffer(batch.column(text))
        words = word_spans(*buffer)
        yield batch, buffer, words, tag_words(field, word_features(buffer[0], *words), words[2])


def find_secrets(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) by start.

    Spans of kind ``model`` are words the field tags and no pattern touches.
    Null and empty texts have none. An input column named ``secrets`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != "secrets"]
    shared = docs.sparkSession.sparkContext.broadcast(field)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (data, offsets), (starts, ends, bounds), tags in tagged_slices(shared.value, batches, text):
            texts = batch.column(text)
            tagged = np.flatnonzero(tags)
            owner = np.searchsorted(bounds, tagged, side="right") - 1
            by_text: dict[int, list[tuple[int, int]]] = {}
            for w, i in zip(tagged.tolist(), owner.tolist()):
                runs = by_text.setdefault(i, [])
                if tags[w] == INSIDE and runs and runs[-1][1] == w:
                    runs[-1] = (runs[-1][0], w + 1)
                else:
                    runs.append((w, w + 1))
            out: list[list[dict]] = [[]] * len(texts)
            for i in np.union1d(texts_to_search(data, offsets), np.array(list(by_text), np.int64)).tolist():
                spans = pattern_spans(texts[i].as_py() or "")
                known = list(spans)
                for a, b in by_text.get(i, ()):
                    start = len(data[offsets[i]:starts[a]].tobytes().decode())
                    end = start + len(data[starts[a]:ends[b - 1]].tobytes().decode())
                    if not any(s < end and e > start for s, _, e in known):
                        spans.append((start, "model", end))
                spans.sort(key=lambda s: (s[0], KINDS.index(s[1])))
                out[i] = [{"kind": k, "start": s, "end": e} for s, k, e in spans]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(out, spans_type)],
                                             [*(f.name for f in kept), "secrets"])

    return docs.select(*(f.name for f in kept)).mapInArrow(run, T.StructType([*kept, T.StructField("secrets", SPANS)]))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced by ``mark``; no row is dropped and no other column changes."""
    field = train(docs)
    # From the first span to the last; spans that overlap are replaced as one.
    clean = F.aggregate(
        "secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            F.when(s["start"] < a["end"], a["text"])
            .otherwise(F.concat(a["text"], F.substring("text", a["end"] + 1, s["start"] - a["end"]), F.lit(mark))).alias("text"),
            F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: F.concat(a["text"], F.substring("text", a["end"] + 1, F.lit(2**31 - 1))))
    clean = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return carrying_others(docs, ("text",), lambda rows: find_secrets(rows, field).withColumn("text", clean))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets by kind, and where all of them lie, for every document."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    found = find_secrets(docs, train(docs))
    return found.select(
        "doc_id", *map(_count, PATTERNS),
        F.sha2(_digest(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        _digest(F.col("secrets")).alias("spans"))
