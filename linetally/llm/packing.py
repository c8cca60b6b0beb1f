"""Packing tokenised documents into fixed-length training sequences.

Documents stay in the order of their partition and lie end to end, each closed
by an end token. Sequences are windows over that stream. Where the windows are
cut is chosen by dynamic programming over candidate cuts: document ends,
sentence ends and, where a sentence runs long, every few tokens. The cost of a
window is its padding plus the penalty of the cut that closes it; a monotone
queue yields the cheapest predecessor of each cut in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import slices
from linetally.llm.bpe import RANK_FILE, PieceCache, encode, read_vocabulary
from linetally.sources.tables import read_table

WINDOW = 1024
END_TOKEN = 0

# Costs, in tokens of padding. Splitting a document between sentences is worth
# two tokens of padding, splitting a sentence is worth eight.
SENTENCE_PENALTY = 2
INNER_PENALTY = 8
# Within a sentence a cut is possible at every such multiple of tokens.
INNER_STEP = 24

PIECE_SCHEMA = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType())])


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Indexes of the cuts that end each window, the last cut included.

    ``places`` rise from above 0, no two neighbours (nor the start and the
    first) further apart than ``window``. Minimises padding plus penalties.
    """
    at, fee = places.tolist(), penalties.tolist()
    fee[-1] = 0
    # Best total up to a cut, less padding that depends on the later cut only:
    # best(j) = min over i in reach of (best(i) + at(i)) + window - at(j) + fee(j)
    came = [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # (best + at, at, index), rising
    for j, here in enumerate(at):
        while here - queue[0][1] > window:
            queue.popleft()
        best, _, came[j] = queue[0]
        value = best + window + fee[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    chosen, j = [], len(at) - 1
    while j >= 0:
        chosen.append(j)
        j = came[j]
    return chosen[::-1]


def candidate_cuts(ends: np.ndarray, document_ends: np.ndarray, total: int,
                   step: int = INNER_STEP) -> tuple[np.ndarray, np.ndarray]:
    """Places where windows may end and their penalties; ``ends`` are sentence ends, sorted."""
    known = np.union1d(ends, document_ends)
    gaps = np.diff(known, prepend=0)
    extra = np.maximum((gaps - 1) // step, 0)
    inner = np.repeat(known - gaps, extra)
    inner = inner + step * (1 + np.arange(len(inner)) - np.repeat(np.cumsum(extra) - extra, extra))
    places = np.concatenate([known, inner])
    penalties = np.full(len(places), INNER_PENALTY, np.int64)
    penalties[:len(known)] = np.where(np.isin(known, document_ends, assume_unique=True), 0, SENTENCE_PENALTY)
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def pack(docs: DataFrame, vocabulary_path: str, text: str = "text", key: str = "doc_id",
         window: int = WINDOW) -> DataFrame:
    """Pieces of documents and the sequence and offset where each lies.

    One row per piece: ``key``, ``start`` and ``length`` in tokens of its
    document, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (the end
    token included), ``sequence_id`` and ``offset``. A sequence holds at most
    ``window`` tokens. Every document has at least its end token: a null or
    empty text gives one piece of one token. Repeated rows are separate
    documents; other columns are left out.

    Each partition is packed by itself, so only its last sequence may stay
    short; memory holds one slice of text and the tokens of an open sequence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCache(read_vocabulary(vocabulary_path)))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *PIECE_SCHEMA])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = shared.value
        v = cache.vocabulary
        last = v.data[v.offsets[1:] - 1]
        closes = np.isin(last, list(b".!?\n"))  # tokens after which a sentence has ended
        sequence = TaskContext.get().partitionId() << 32
        # the open rest: its tokens, and for each of its documents the key, tokens before it and size
        rest = np.empty(0, np.uint32)
        rest_ends = rest_from = rest_size = np.empty(0, np.int64)
        rest_keys = None

        def cut(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rest, rest_ends, rest_from, rest_size, rest_keys, sequence
            if not len(rest):
                return
            sentence_ends = np.flatnonzero(closes[rest]) + 1
            places, penalties = candidate_cuts(sentence_ends, rest_ends, len(rest))
            cuts = places[choose_cuts(places, penalties, window)]
            if not final:  # the last windows are chosen again with what follows
                cuts = cuts[:-2]
                if not len(cuts):
                    return
            done = cuts[-1]
            ends = np.union1d(rest_ends[rest_ends <= done], cuts)
            starts = np.concatenate([[0], ends[:-1]])
            doc = np.searchsorted(rest_ends, ends)
            doc_starts = np.concatenate([[0], rest_ends[:-1]])
            window_of = np.searchsorted(cuts, ends)
            window_starts = np.concatenate([[0], cuts[:-1]])
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(rest[:done].astype("<u4"))])
            yield pa.RecordBatch.from_arrays([
                rest_keys.take(pa.array(doc)), pa.array(starts - doc_starts[doc] + rest_from[doc]),
                pa.array(ends - starts), ids.cast(pa.binary()), pa.array(rest_size[doc]),
                pa.array(sequence + window_of), pa.array(starts - window_starts[window_of])], names)
            sequence += len(cuts)
            first = np.searchsorted(rest_ends, done, side="right")
            rest_from = rest_from[first:].copy()
            if first < len(rest_ends):
                rest_from[0] += max(0, done - doc_starts[first])
            rest, rest_ends, rest_size, rest_keys = rest[done:], rest_ends[first:] - done, rest_size[first:], rest_keys[first:]

        for batch in slices(batches, text):
            e = encode(cache, batch.column(text))
            sizes = np.diff(e.offsets) + 1
            ends = np.cumsum(sizes)
            ids = np.full(ends[-1], END_TOKEN, np.uint32)
            inner = np.ones(len(ids), bool)
            inner[ends - 1] = False
            ids[inner] = e.ids
            keys = batch.column(key)
            rest_keys = keys if rest_keys is None else pa.concat_arrays([rest_keys, keys])
            rest_ends = np.concatenate([rest_ends, len(rest) + ends])
            rest = np.concatenate([rest, ids])
            rest_from = np.concatenate([rest_from, np.zeros(len(sizes), np.int64)])
            rest_size = np.concatenate([rest_size, sizes])
            yield from cut(final=False)
        yield from cut(final=True)

    return docs.select(key, text).mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into training sequences, with a checksum of each piece's tokens."""
    return packed(read_table(spark, data_dir, "documents", ("doc_id", "text")), tokenizer_dir)


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with the vocabulary of a tokenizer folder: pieces with their token ``ids``."""
    return pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with a checksum in place of the ids."""
    return packed_tokens(docs, tokenizer_dir).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                                      "sequence_id", "offset")
