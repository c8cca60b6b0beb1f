"""Quality rules: repetition within a document and lines shared across a host.

Lines that many different documents of one host carry (menus, notices) are
boilerplate. They are counted for every host; a document that consists of
little else is depleted and rejected. All of it is DataFrame expressions.

Copies of one document share all their lines without any being boilerplate.
So documents are first counted for every line, and lines found in many of them
are counted again by what their documents hold besides such lines: exact copies
then count once. Copies with an edited line hold different text and count each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.columns import carrying_others
from linetally.session import materialize
from linetally.sources.tables import read_table

SPACE = r"[ \t\n\x0B\f\r]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A line is boilerplate if more than this share of its host's documents, and
# more than this many, contain it.
LINE_SHARE = 0.01
LINE_DOCUMENTS = 50
# A document is depleted if less than this share of its characters is left
# without boilerplate lines.
MIN_LEFT = 0.2

# Boilerplate lines are shipped to every task up to this many (8 bytes each);
# beyond it documents and lines meet in a shuffled join by host.
BROADCAST_LINES = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def word_keys(word_list: Column) -> Column:
    """A 64-bit key per word: its length (up to 127) above 56 bits of hash."""
    return F.transform(word_list, lambda w: F.shiftleft(F.least(F.char_length(w), F.lit(127)).cast("long"), 56)
                       .bitwiseOR(F.xxhash64(w).bitwiseAND(F.lit((1 << 56) - 1))))


def repeated_words(keys: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more in the list.

    The low bits of each window's hash are replaced by its place, so sorting
    brings equal windows together with their places.
    """
    def sorted_windows(k: Column) -> Column:
        low = F.pow(F.lit(2), F.ceil(F.log2(F.size(k)))).cast("long") - 1
        return let(F.struct(low.alias("low"), F.lit((1 << 63) - 1).bitwiseXOR(low).alias("high")), lambda m: F.struct(
            m["low"].alias("low"), F.sort_array(F.transform(F.sequence(F.lit(0), F.size(k) - 3), lambda i: F.xxhash64(
                F.get(k, i), F.get(k, i + 1), F.get(k, i + 2)).bitwiseAND(m["high"]).bitwiseOR(i.cast("long")))).alias("windows")))

    def places(s: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(0), F.size(s["windows"]) - 1), lambda i: F.get(s["windows"], i)
                         .bitwiseXOR(F.get(s["windows"], i + 1)) <= s["low"])
        return let(pairs, lambda at: F.sort_array(F.array_union(
            F.transform(at, lambda i: F.get(s["windows"], i).bitwiseAND(s["low"])),
            F.transform(at, lambda i: F.get(s["windows"], i + 1).bitwiseAND(s["low"])))))

    def covered(at: Column) -> Column:
        three = F.lit(3).cast("long")
        return F.aggregate(F.transform(at, lambda x, i: F.least(three, F.coalesce(F.get(at, i + 1) - x, three))),
                           F.lit(0).cast("long"), lambda a, b: a + b)

    return let(keys, lambda k: F.when(F.size(k) < 3, F.lit(0).cast("long")).otherwise(
        let(let(sorted_windows(k), places), covered)))


def filled_lines(text: Column) -> Column:
    """The lines of ``text`` that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))


def line_hash(line: Column) -> Column:
    """Lines are compared without case and outer blanks."""
    return F.xxhash64(F.trim(F.lower(line)))


def measures(text: Column) -> Column:
    """Counts and lines of one text as a struct; a null text has no words.

    ``lines`` holds hash and length of every line with a word.
    """
    def of_words(w: Column) -> Column:
        return let(word_keys(w), lambda keys: F.struct(
            F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(keys).alias("n_repeat_words")))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.transform(lines, lambda x: F.struct(line_hash(x).alias("line"), F.char_length(x).alias("chars"))).alias("lines"))

    return let(F.coalesce(text, F.lit("")), lambda t: F.struct(
        let(words(t), of_words).alias("words"), F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(filled_lines(t), of_lines).alias("lines")))


def lines_by_host(lines: DataFrame) -> DataFrame:
    """One row per host with its ``_common`` lines, marked for broadcast if they are few enough."""
    by_host = lines.groupBy("host").agg(F.collect_set("line").alias("_common")).withColumnRenamed("host", "_site")
    return F.broadcast(by_host) if lines.count() <= BROADCAST_LINES else by_host


def boilerplate_lines(rows: DataFrame, share: float, least: int) -> DataFrame:
    """``host`` and ``line`` (hash) of lines that more documents of the host carry than the limits allow.

    ``rows`` has the ``host`` and the distinct ``lines`` of every document.
    """
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("size"))

    def above_limits(counts: DataFrame) -> DataFrame:
        return (counts.where(F.col("documents") > least).alias("c").join(sizes.alias("s"), F.col("c.host").eqNullSafe(F.col("s.host")))
                .where(F.col("documents") > share * F.col("size")).select("c.host", "line"))

    frequent = materialize(above_limits(
        rows.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))),
        "frequent-lines")
    return above_limits(
        rows.join(lines_by_host(frequent), F.col("host").eqNullSafe(F.col("_site")))
        .select("host", F.xxhash64(F.array_except("lines", "_common")).alias("rest"),
                F.explode(F.array_intersect("lines", "_common")).alias("line"))
        .groupBy("host", "line").agg(F.count_distinct("rest").alias("documents")))


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "left_share", "base_failed", "kept")


def quality_rules(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = MIN_WORDS,
                  max_repeated_percent: int = MAX_REPEATED_PERCENT, line_share: float = LINE_SHARE,
                  line_documents: int = LINE_DOCUMENTS, min_left: float = MIN_LEFT, with_text: bool = False) -> DataFrame:
    """``docs`` with counts, ``left_share``, ``base_failed`` and ``kept``.

    ``base_failed`` marks short or repetitive texts; ``kept`` is false for
    those and for depleted documents. A null or empty text has no words and
    fails. Rows with a null host form one host. Input columns named like the
    results are replaced; all others pass through, the text only if
    ``with_text``, which also adds ``left_text``, the text without its
    boilerplate lines. Measures are stored in the checkpoint folder while lines
    are counted; with the text only the lines' hashes are, as a copy of all
    texts would cost more.
    """
    results = (*RESULTS, "left_text") if with_text else RESULTS
    own = [c for c in docs.columns if c not in results and (with_text or c != text)]
    # A generator's result is computed once per row; filters on it can't be
    # pushed below it, where they would measure the text again.
    measured = (
        docs.select(*docs.columns, F.explode(F.array(measures(F.col(text)))).alias("_m"))
        .select(*own, F.col(host).alias("_host"), "_m.words.*", "_m.n_symbols", "_m.lines.*")
        .withColumnRenamed("lines", "_lines"))
    if not with_text:
        measured = materialize(measured, "quality-measures")
        rows = measured.select(F.col("_host").alias("host"), F.array_distinct("_lines.line").alias("lines"))
    else:
        hashes = F.array_distinct(F.transform(filled_lines(F.coalesce(F.col(text), F.lit(""))), line_hash))
        rows = materialize(docs.select(F.col(host).alias("host"), hashes.alias("lines")), "document-lines")
    common = materialize(boilerplate_lines(rows, line_share, line_documents), "boilerplate-lines")

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + x["chars"])

    left = F.when(F.col("_common").isNull() | (F.size("_lines") == 0), F.lit(1.0)).otherwise(
        1 - chars(F.filter("_lines", lambda x: F.array_contains("_common", x["line"]))) / chars(F.col("_lines")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    judged = (measured.join(lines_by_host(common), F.col("_host").eqNullSafe(F.col("_site")), "left")
              .withColumn("left_share", left).withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left)))
    if with_text:
        others = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_common", line_hash(line)))
        judged = judged.withColumn("left_text", F.when(F.col("left_share") < 1, F.array_join(others, "\n")).otherwise(F.col(text)))
    return judged.select(*own, *results)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, their texts without boilerplate lines and all else as it is."""
    return carrying_others(docs, ("text", "source"), lambda rows: (
        quality_rules(rows, with_text=True).where("kept").withColumn("text", F.col("left_text"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text", "source"))
    return quality_rules(docs).select("doc_id", *(c for c in RESULTS if c != "left_share"), "left_share")
