"""Groups spelling variants: words that differ by one letter put in, left out or replaced.

Two such words share a beginning and an end that together reach the longer
one's length less one. Where they differ lies in one of ``PARTS`` stretches of
the longer word, so the two share a tile: the letters before that stretch and
those behind it. The words of a tile lie in two padded matrices of code
points, one flush left and one flush right, and whole blocks of rows are
compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.partitioning import spread
from linetally.session import discard, materialize
from linetally.sources.tables import read_table

WORD = r"([A-Za-zÀ-ÿ]+)"
MIN_LENGTH = 5
MIN_COUNT = 3

# A form is at least so many times as frequent as its variant.
DOMINANCE = 2

PARTS = 3

# Tiles of more words are compared block by block, each pair of blocks on its own.
BLOCK_ROWS = 1024

# Code points of a block: very long words get blocks of fewer rows.
BLOCK_CELLS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PAIRS = "word string, n long, near string, near_n long"


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of all texts, A-Z lower-cased, with their number of occurrences ``n``.

    Occurrences are counted before the shuffle. Null texts hold no words.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(1))).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _tiles() -> list:
    """The tiles of a word, each named by the longer word's length, the part and the letters around that part."""
    word, tiles = F.col("word"), []
    for more in (0, 1):  # the word is the longer one, or one letter shorter
        longer = F.length(word) + more
        for part in range(PARTS):
            head = F.floor(longer * part / PARTS).cast("int")
            tail = (longer - F.floor(longer * (part + 1) / PARTS)).cast("int")
            end = F.when(tail > 0, F.substring(word, F.length(word) - tail + 1, tail)).otherwise("")
            tiles.append(F.struct(longer.alias("longer"), F.lit(part).alias("part"),
                                  F.substring(word, F.lit(1), head).alias("head"), end.alias("tail")))
    return tiles


def _blocks(words: DataFrame) -> DataFrame:
    """Every word once for each pair of blocks it is compared in; tiles of one word go."""
    key = ["longer", "part", "head", "tail"]
    tiled = words.select("word", "n", F.explode(F.array(*_tiles())).alias("t")).select("word", "n", "t.*")
    sized = tiled.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy(*key))).where("size > 1")
    rows = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), (F.lit(BLOCK_CELLS) / F.col("longer")).cast("int")))
    blocks = sized.withColumn("blocks", F.ceil(F.col("size") / rows).cast("int"))
    own = blocks.withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "word", "n", "longer", "part", "own",
        F.concat_ws(" ", *key, F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
        (F.col("own") == F.col("other")).alias("same_block"))


def _matrix(words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, padded behind and padded before; the last column always differs between rows."""
    width = int(lengths.max())
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left, right = np.zeros((2, len(words), width), np.uint32)
    left[row, place] = points
    right[row, np.repeat(lengths, lengths) - 1 - place] = points
    return left, right


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows; different words always part somewhere."""
    return np.argmax(a != b, axis=1)


def near_rows(words: list[str], tile: np.ndarray, longer: np.ndarray, part: np.ndarray,
              own: np.ndarray, same_block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that share a tile and differ by one letter within the tile's part.

    Rows are ordered by tile. Row i is compared with row i + d of its tile,
    for all i at once and one d after another.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    left, right = _matrix(words, lengths)
    end = np.searchsorted(tile, tile, "right")
    found = [np.empty((2, 0), np.int64)]
    rows, distance = np.arange(len(words)), 1
    while True:
        rows = rows[rows + distance < end[rows]]
        if not len(rows):
            return tuple(np.concatenate(found, axis=1))
        a, b = rows, rows + distance
        # rows of one block meet in the pair of that block with itself
        use = (same_block[a] | (own[a] != own[b])) & (np.maximum(lengths[a], lengths[b]) == longer[a])
        a, b = a[use], b[use]
        head = _agreement(left[a], left[b])
        near = head + _agreement(right[a], right[b]) >= longer[a] - 1
        # the first letter that differs names the one part that reports the pair
        at = np.minimum(head, longer[a] - 1)
        near &= (at >= longer[a] * part[a] // PARTS) & (at < longer[a] * (part[a] + 1) // PARTS)
        found.append(np.stack([a[near], b[near]]))
        distance += 1


def _chunks(tile: np.ndarray, longer: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of whole tiles, with words of about one length and ``BLOCK_CELLS`` code points or little more."""
    starts = np.flatnonzero(np.diff(tile, prepend=-1))
    size = np.cumsum(longer)[starts] // BLOCK_CELLS
    cuts = starts[np.flatnonzero((np.diff(size) != 0) | (np.diff(longer[starts]) != 0)) + 1]
    return zip([0, *cuts], [*cuts, len(tile)])


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words in both directions: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` holds each ``word`` once, with its count ``n``.
    """
    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        tile = rows.column("tile").combine_chunks().dictionary_encode().indices.to_numpy()
        longer, part, own, same, n = (rows.column(c).to_numpy() for c in ("longer", "part", "own", "same_block", "n"))
        for a, b in _chunks(tile, longer):
            text = rows.column("word").slice(a, b - a).to_pylist()
            x, y = near_rows(text, *(v[a:b] for v in (tile, longer, part, own, same)))
            x, y = np.concatenate([x, y]), np.concatenate([y, x])
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays([text.take(pa.array(x)), pa.array(n[a + x]), text.take(pa.array(y)),
                                              pa.array(n[a + y])], ["word", "n", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            # the last tile may go on in the next batch
            last = pc.index(rows.column("tile"), rows.column("tile")[-1]).as_py()
            waiting = rows.slice(last)
            if last:
                yield from compare(rows.slice(0, last))
        if waiting is not None:
            yield from compare(waiting)

    return spread(_blocks(words), "tile").sortWithinPartitions("tile").mapInArrow(run, PAIRS)


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word met when forms are followed.

    A form is at least twice as frequent as its word, so no chain is longer
    than the binary logarithm of the largest count. Each round doubles the
    steps taken.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(links.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        discard(links)
        links = longer
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_groups(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word of the texts with its usual form.

    ``form`` is the most frequent of the words one letter away, of equally
    frequent ones the first by code point, if it is at least ``DOMINANCE``
    times as frequent as the word; otherwise null, as is ``form_n``.
    ``root`` follows the forms to the last, and is the word itself without
    one. ``n_near`` counts all words one letter away. Only ``text`` is read;
    null and empty texts and empty tables hold no words.
    """
    words = materialize(word_counts(docs, min_length, min_count), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("best.order"))
    strong = F.col("form_n") >= DOMINANCE * F.col("n")
    formed = materialize(judged.select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, F.col("form_n")).alias("form_n")), "spelling-forms")
    discard(words)
    roots = _roots(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the words of the ``documents`` table."""
    return spelling_groups(read_table(spark, data_dir, "documents", ("text",)))
