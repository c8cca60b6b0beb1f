"""Byte-level BPE encoding and decoding of whole documents.

A text is first split into pieces (words with their leading space, digit
runs, punctuation runs, white space, English contractions), then every piece
is merged by token rank. Both steps run on flat arrays:

- Every code point gets a class, looked at together with its right neighbour.
  A class is a transition function of a small automaton whose state says what
  kind of piece is open. Function composition is associative and the functions
  reachable by composition are few, so a blocked prefix scan over a composition
  table gives the state at every position, and with it the piece starts.
- Equal pieces of a batch are merged once. All distinct pieces merge side by
  side: each round joins, in every piece, its pair of lowest rank.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import slices, take_runs, text_buffer
from linetally.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pieces longer than this merge one by one with a heap, so a run of 100,000
# letters costs n log n instead of one round per merge for the whole batch.
LONG_PIECE = 64

# Decoding works on about so many tokens at once.
SLICE_TOKENS = 1_000_000

# --- splitting -------------------------------------------------------------

LETTER, NUMBER, OTHER, SPACE_INNER, SPACE_JOINS, SPACE_ALONE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)

# For each class: the state after it, from each state, and the states in which
# it continues the open piece instead of starting one. SPACE_INNER is white
# space before more white space or the end; SPACE_JOINS a blank that the next
# piece takes along; SPACE_ALONE other white space before a word. The suffix
# classes are an apostrophe that begins 's 't 'm 'd or 're 've 'll.
_CONTINUES = {
    LETTER: {IN_LETTERS: IN_LETTERS, AFTER_SPACE: IN_LETTERS, ONE_LEFT: CLOSED, TWO_LEFT: ONE_LEFT},
    NUMBER: {IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS},
    OTHER: {IN_OTHER: IN_OTHER, AFTER_SPACE: IN_OTHER},
    SPACE_INNER: {IN_SPACE: IN_SPACE},
    SPACE_JOINS: {},
    SPACE_ALONE: {},
    SHORT_SUFFIX: {IN_OTHER: IN_OTHER, AFTER_SPACE: IN_OTHER},
    LONG_SUFFIX: {IN_OTHER: IN_OTHER, AFTER_SPACE: IN_OTHER},
}
_OPENS = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE_INNER: IN_SPACE,
          SPACE_JOINS: AFTER_SPACE, SPACE_ALONE: CLOSED, SHORT_SUFFIX: ONE_LEFT, LONG_SUFFIX: TWO_LEFT}
_BLOCK = 64


class _Automaton(NamedTuple):
    """Lookup tables; the ones of ``bytes`` map one byte to another through ``bytes.translate``."""
    kinds: np.ndarray  # code point -> LETTER, NUMBER, OTHER or SPACE_INNER
    byte_kinds: bytes  # byte -> the same for ASCII, INSIDE for bytes within a code point
    functions: bytes  # class, or class + 8 at the start of a text -> function number; INSIDE -> identity
    compose: bytes  # function a << 4 | function b -> a, then b
    apply: bytes  # function << 3 | state -> state
    starts: bytes  # state << 5 | class -> 1 if the class starts a piece


INSIDE = 16
_IDENTITY = 0


@functools.lru_cache(1)
def _automaton() -> _Automaton:
    points = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000], np.uint32)
    every = points.tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE_INNER, r"\s")):
        kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind

    def step(state: int, kind: int) -> int:
        return _CONTINUES[kind].get(state, _OPENS[kind])

    symbols = [tuple(step(s, k) for s in range(8)) for k in range(8)] + [(_OPENS[k],) * 8 for k in range(8)]
    known = {tuple(range(8)): _IDENTITY}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in symbols:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    assert len(known) <= 16, "functions no longer fit in four bits"
    functions = [*known] + [tuple(range(8))] * (16 - len(known))

    def table(value) -> bytes:
        return bytes(value(i) for i in range(256))

    return _Automaton(
        kinds, bytes(kinds[:128]) + bytes([INSIDE] * 128),
        table(lambda i: known[symbols[i]] if i < 16 else _IDENTITY),
        table(lambda i: known[tuple(functions[i & 15][s] for s in functions[i >> 4])]),
        table(lambda i: functions[i >> 3 & 15][i & 7]),
        table(lambda i: int(i & 31 < 8 and i >> 5 not in _CONTINUES[i & 31])))


def _look_up(table: bytes, values: np.ndarray) -> np.ndarray:
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


def _states_before(functions: np.ndarray, a: _Automaton) -> np.ndarray:
    """The automaton's state before each position, by a blocked prefix scan."""
    n = len(functions)
    rows = -(-n // _BLOCK)
    blocks = np.full(rows * _BLOCK, _IDENTITY, np.uint8)
    blocks[:n] = functions
    blocks = np.ascontiguousarray(blocks.reshape(rows, _BLOCK).T)  # position in the block x block
    for j in range(1, _BLOCK):
        blocks[j] = _look_up(a.compose, blocks[j - 1] << 4 | blocks[j])
    entry = _states_before(blocks[-1], a) if rows > 1 else np.full(1, CLOSED, np.uint8)
    before = np.empty((_BLOCK, rows), np.uint8)
    before[0] = entry
    before[1:] = _look_up(a.apply, blocks[:-1] << 3 | entry).reshape(_BLOCK - 1, rows)
    return before.T.reshape(-1)[:n]


def _code_points(data: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of more than one byte that begin at ``lead``, and their widths."""
    first = data[lead].astype(np.int32)
    widths = 2 + (first >= 0xE0) + (first >= 0xF0)
    codes = first & (0x7F >> widths)
    for k in (1, 2, 3):
        more = widths > k
        codes[more] = codes[more] << 6 | data[lead[more] + k] & 0x3F
    return codes, widths


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of all pieces, end to end, and the offsets of each text in the piece list."""
    a, n = _automaton(), len(data)
    if not n:
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    kind = _look_up(a.byte_kinds, data).copy()
    lead = np.flatnonzero(data >= 0xC0)
    codes, widths = _code_points(data, lead)
    kind[lead] = a.kinds[codes]
    at_start = np.zeros(n + 1, bool)
    at_start[offsets] = True
    space = kind == SPACE_INNER
    wide = space[lead]
    wide, after = lead[wide], (lead + widths)[wide]
    before_word = np.append(space[:-1] & ~space[1:] & ~at_start[1:-1], False)
    inner = after < n
    before_word[wide] = False
    before_word[wide[inner]] = ~space[after[inner]] & ~at_start[after[inner]]
    kind[before_word] = SPACE_ALONE
    kind[before_word & (data == 32)] = SPACE_JOINS
    quote = np.flatnonzero(data[:-1] == 39)
    quote = quote[~at_start[quote + 1]]
    next_one = data[quote + 1]
    kind[quote[np.isin(next_one, list(b"stmd"))]] = SHORT_SUFFIX
    two = quote < n - 2
    quote, next_one = quote[two], next_one[two]
    next_two = data[quote + 2]
    pair = ~at_start[quote + 2] & np.logical_or.reduce([(next_one == x) & (next_two == y) for x, y in (b"re", b"ve", b"ll")])
    kind[quote[pair]] = LONG_SUFFIX
    states = _states_before(_look_up(a.functions, kind + (at_start[:-1].view(np.uint8) << 3)), a)
    starts = np.flatnonzero(_look_up(a.starts, states << 5 | kind).view(bool) | at_start[:-1])
    return np.append(starts, n), np.searchsorted(starts, offsets)


# --- merging ---------------------------------------------------------------

class Vocabulary(NamedTuple):
    """Token bytes by id, and the rank of every pair of tokens that forms a token."""
    data: np.ndarray  # bytes of all tokens end to end
    offsets: np.ndarray
    byte_ids: np.ndarray  # byte -> id
    byte_pairs: np.ndarray  # byte, byte -> rank of the token they form
    pairs: np.ndarray  # sorted left << 16 | right
    merged: np.ndarray  # id of the token each pair forms, which is also its rank


NO_RANK = np.int32(2**31 - 1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank a line. At most 65,536 tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if sorted(ranks.values()) != list(range(len(ranks))) or len(ranks) > 1 << 16:
        raise ValueError(f"{path} doesn't number its tokens from 0 to at most 65,535")
    tokens = sorted(ranks, key=ranks.get)
    pairs = {ranks[t[:i]] << 16 | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t))
             if t[:i] in ranks and t[i:] in ranks}
    keys = np.array(sorted(pairs), np.uint32)
    byte_pairs = np.array([[ranks.get(bytes([a, b]), NO_RANK) for b in range(256)] for a in range(256)], np.int32)
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]),
                      np.array([ranks[bytes([b])] for b in range(256)], np.int32), byte_pairs, keys,
                      np.array([pairs[int(k)] for k in keys], np.int32))


def _ranks(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
    at = np.searchsorted(v.pairs, keys)
    at[at == len(v.pairs)] = 0
    return np.where(v.pairs[at] == keys, v.merged[at], NO_RANK)


def _merge_long(v: Vocabulary, ids: list[int]) -> list[int]:
    """Merge one piece: always the leftmost pair of lowest rank, found by a heap."""
    def rank(i: int, j: int) -> int:
        key = ids[i] << 16 | ids[j]
        at = int(np.searchsorted(v.pairs, key))
        return int(v.merged[at]) if at < len(v.pairs) and v.pairs[at] == key else -1

    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    first = _ranks(v, np.array(ids[:-1]), np.array(ids[1:]))
    heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
    heapq.heapify(heap)
    while heap:
        merged, i, left, right = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j >= n or ids[j] != right:
            continue  # one side has merged since
        ids[i], ids[j], after[i] = merged, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
            if (r := rank(i, after[i])) >= 0:
                heapq.heappush(heap, (r, i, merged, ids[after[i]]))
        if before[i] >= 0 and (r := rank(before[i], i)) >= 0:
            heapq.heappush(heap, (r, before[i], ids[before[i]], merged))
    return [t for t in ids if t >= 0]


def merge_pieces(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every piece end to end, and the offsets of each piece."""
    lengths = np.diff(offsets)
    ids = v.byte_ids[data]
    piece = np.repeat(np.arange(len(lengths)), lengths)
    alive = np.ones(len(ids), bool)
    at = np.flatnonzero((lengths <= LONG_PIECE)[piece])  # tokens of the pieces that still merge
    owner, now = piece[at], ids[at]
    ranks = np.full(len(at), NO_RANK, np.int32)
    ranks[:-1] = np.where(owner[1:] == owner[:-1], v.byte_pairs[data[at[:-1]], data[at[1:]]], NO_RANK)
    while len(at) > 1:
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sizes = np.diff(np.append(heads, len(at)))
        lowest = np.repeat(np.minimum.reduceat(ranks, heads), sizes)
        hit = (ranks == lowest) & (lowest != NO_RANK)
        chosen = np.flatnonzero(hit)
        if not len(chosen):
            break
        # of equal pairs that overlap, as in "aaa", every other one merges
        run_start = np.concatenate([[True], np.diff(chosen) != 1])
        order = np.arange(len(chosen))
        chosen = chosen[(order - np.maximum.accumulate(np.where(run_start, order, 0))) % 2 == 0]
        now[chosen] = ranks[chosen]
        ids[at[chosen]] = ranks[chosen]
        alive[at[chosen + 1]] = False
        stays = lowest != NO_RANK
        stays[chosen + 1] = False
        stale = np.zeros(len(at) + 1, bool)
        stale[chosen] = True
        at, owner, now, ranks = at[stays], owner[stays], now[stays], ranks[stays]
        stale = np.append(stale[:-1][stays], False)
        stale[:-1] |= stale[1:]  # the pair to the left of a merged token changes too
        redo = np.flatnonzero(stale[:-1])
        ranks[redo] = NO_RANK
        redo = redo[redo < len(at) - 1]
        redo = redo[owner[redo] == owner[redo + 1]]
        ranks[redo] = _ranks(v, now[redo], now[redo + 1])
    for p in np.flatnonzero(lengths > LONG_PIECE):
        a, b = offsets[p], offsets[p + 1]
        merged = _merge_long(v, ids[a:b].tolist())
        ids[a:a + len(merged)] = merged
        alive[a + len(merged):b] = False
    out = np.zeros(len(offsets), np.int64)
    np.cumsum(np.bincount(piece[alive], minlength=len(lengths)), out=out[1:])
    return ids[alive], out


class PieceCache:
    """Token ids of pieces met before, up to ``limit`` pieces; later ones are merged whenever they come.

    Tasks get it as a broadcast value, which a Python worker keeps from task to
    task, so each worker fills a cache of its own.
    """

    def __init__(self, vocabulary: Vocabulary, limit: int = 500_000):
        self.vocabulary, self.limit = vocabulary, limit
        self.pieces = pa.array([], pa.large_binary())
        self.ids, self.offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def tokens(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct ``pieces`` end to end, and the offsets of each piece."""
        found = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(found.is_null())
        bounds = np.frombuffer(new.buffers()[1], np.int64)[:len(new) + 1] if len(new) else np.zeros(1, np.int64)
        data = np.frombuffer(new.buffers()[2], np.uint8)[:bounds[-1]] if len(new) else np.empty(0, np.uint8)
        ids, offsets = merge_pieces(self.vocabulary, data, bounds)
        every = np.concatenate([self.ids, ids])
        ends = np.concatenate([self.offsets, self.offsets[-1] + offsets[1:]])
        rows = pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        rows[rows < 0] = len(self.pieces) + np.arange(len(new))
        room = min(len(new), self.limit - len(self.pieces))
        if room > 0:
            self.pieces = pa.concat_arrays([self.pieces, new[:room]])
            self.offsets = ends[:len(self.pieces) + 1]
            self.ids = every[:self.offsets[-1]]
        return take_runs(every, ends, rows)


class Encoded(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray  # of each text in ids
    pieces: np.ndarray  # offsets of each piece in ids
    text_pieces: np.ndarray  # of each text in pieces


def encode(cache: PieceCache, texts: pa.Array) -> Encoded:
    """Encode a batch of texts; each distinct piece is merged at most once."""
    data, offsets = text_buffer(texts)
    ends, text_pieces = piece_offsets(data, offsets)
    if len(ends) == 1:
        return Encoded(np.empty(0, np.int32), np.zeros(len(offsets), np.int64), np.zeros(1, np.int64), text_pieces)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1,
                                              [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    ids, runs = cache.tokens(coded.dictionary)
    ids, piece_ends = take_runs(ids, runs, coded.indices.to_numpy())
    return Encoded(ids, piece_ends[text_pieces], piece_ends, text_pieces)


# --- DataFrame operators -----------------------------------------------------

def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32, copy=False)))


def _without(schema: T.StructType, *names: str) -> list[T.StructField]:
    return [f for f in schema.fields if f.name not in names]


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``ids`` (array<int>) and ``piece_ends``.

    ``piece_ends`` gives, for each piece of the text, the number of tokens up
    to its end, so a range of tokens can be decoded at piece borders. A null or
    empty text has empty arrays. Other columns pass through, but input columns
    named like the two results are replaced. The vocabulary (about a megabyte)
    is read once and broadcast.
    """
    kept = _without(docs.schema, text, "ids", "piece_ends")
    shared = docs.sparkSession.sparkContext.broadcast(PieceCache(read_vocabulary(vocabulary_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            e = encode(shared.value, batch.column(text))
            own = np.diff(e.text_pieces)
            ends = e.pieces[1:] - np.repeat(e.offsets[:-1], own)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), _lists(e.ids, e.offsets), _lists(ends, e.text_pieces)],
                [*(f.name for f in kept), "ids", "piece_ends"])

    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("piece_ends", T.ArrayType(T.IntegerType()))])
    return docs.select(*(f.name for f in kept), text).mapInArrow(run, schema)


def token_slices(batches: Iterator[pa.RecordBatch], ids: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into row ranges of about ``SLICE_TOKENS`` tokens; a longer row is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        counts = pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(counts) - counts) // SLICE_TOKENS)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def decode_ids(encoded: DataFrame, vocabulary_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes of its tokens. Null ids decode to no bytes."""
    kept = _without(encoded.schema, "decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in token_slices(batches, ids):
            v, tokens = shared.value, batch.column(ids)
            data, ends = take_runs(v.data, v.offsets, tokens.flatten().to_numpy(zero_copy_only=False))
            counts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0))])
            decoded = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer(ends[counts.astype(np.int64)].astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), decoded],
                                             [*(f.name for f in kept), "decoded"])

    return encoded.select(*(f.name for f in kept)).mapInArrow(
        run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = encode_texts(read_table(spark, data_dir, "documents", ("doc_id", "text")), path)
    return decode_ids(coded.drop("piece_ends"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
