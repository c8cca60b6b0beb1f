"""Numpy helpers shared by the text operators.

Operators receive Arrow batches and work on flat arrays: all texts of a
batch end to end plus offsets, never one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so the arrays of a
# task stay small whatever the Arrow batch size; a longer text is a slice of
# its own.
SLICE_BYTES = 4_000_000

# The same where a task keeps dozens of bytes of numbers for each byte of text.
SMALL_SLICE_BYTES = 1_000_000

WHITE = b" \t\n\x0b\x0c\r"


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end and the offsets of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into row ranges whose texts take about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def take_runs(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``values[offsets[r]:offsets[r + 1]]`` of the chosen rows end to end, and their new offsets."""
    starts = offsets[rows]
    out = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(offsets[rows + 1] - starts, out=out[1:])
    where = np.repeat(starts - out[:-1], np.diff(out))
    where += np.arange(out[-1])
    return values[where], out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased and everything else as it is."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


_WHITE = np.zeros(256, bool)
_WHITE[list(WHITE)] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every white-space separated word, and each text's offsets in the word list."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~_WHITE[data]
    step = np.diff(solid)
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]  # words that meet where two texts meet
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if len(joined):
        starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
    return starts, ends, np.searchsorted(starts, offsets)


_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_POWERS = np.cumprod(np.full(256, _BASE, np.uint64), dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run. Runs are in order and don't overlap.

    A polynomial in the byte's position, summed over each run; bytes beyond
    256 in a run use the powers again, multiplied by the block's number.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    out = np.zeros(int(lengths.sum()), np.uint64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(len(out)) - np.repeat(offsets[:-1], lengths)
    where = place + np.repeat(starts, lengths)
    out[:] = data[where]
    out += np.uint64(1)
    out *= _POWERS[place & 255]
    if lengths.max() > 256:
        block = (place >> 8).astype(np.uint64)
        far = block > 0
        out[far] = mix(out[far] + block[far])
    return mix(np.add.reduceat(out, offsets[:-1]) + lengths.astype(np.uint64))
