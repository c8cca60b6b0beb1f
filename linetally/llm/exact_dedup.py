"""Exact duplicates by progressive refinement.

Rows are compared by ever costlier signs: text length, a hash of the first
characters, a hash of the whole text. Whole texts are hashed only where a
shorter sign occurs more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.columns import carrying_others
from linetally.operators.joins import checked_broadcast
from linetally.session import materialize
from linetally.sources.tables import read_table

PREFIX_CHARS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_LENGTH, _PREFIX, _MANY, _HASH, _ROW = "_dup_length", "_dup_prefix", "_dup_many", "_dup_hash", "_dup_row"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", with_text: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; a null text equals
    an empty one. Of equal texts the row with the largest ``key`` is kept, and
    ``keep_id`` is its key; of several rows with that key, one is kept. Other
    columns pass through (the text only if ``with_text``); input columns named
    like the results are replaced.

    The rows that survive the first two signs are marked in the scan itself if
    those signs fit a broadcast, otherwise by a shuffled join. Groups are
    counted with map-side combining and joined back, so a group may hold any
    share of the rows.
    """
    kept = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept") and (with_text or c != text)]
    signs = docs.select("*", F.octet_length(F.coalesce(text, F.lit(""))).alias(_LENGTH),
                        F.xxhash64(normalised(F.left(text, F.lit(PREFIX_CHARS)))).alias(_PREFIX))
    repeated = materialize(signs.groupBy(_LENGTH, _PREFIX).count().where("count > 1")
                           .select(_LENGTH, _PREFIX, F.lit(True).alias(_MANY)), "dedup-signs")
    rows = materialize(
        signs.join(checked_broadcast(repeated), [_LENGTH, _PREFIX], "left")
        .select(*kept, F.when(F.col(_MANY), F.sha2(normalised(F.col(text)), 256)).alias(_HASH),
                F.monotonically_increasing_id().alias(_ROW)), "dedup-rows")
    groups = (rows.where(F.col(_HASH).isNotNull()).groupBy(_HASH)
              .agg(F.max(F.struct(key, _ROW)).alias("_dup_keep"), F.count(F.lit(1)).alias("group_size")))
    shared = (rows.join(groups, _HASH)
              .select(*kept, F.col(f"_dup_keep.{key}").alias("keep_id"), "group_size",
                      (F.col(f"_dup_keep.{_ROW}") == F.col(_ROW)).alias("kept")))
    single = rows.where(F.col(_HASH).isNull()).select(
        *kept, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return single.unionByName(shared)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when every text is kept once; all their columns stay as they are."""
    return carrying_others(docs, ("doc_id", "text"), lambda rows: exact_duplicates(rows, with_text=True).where("kept"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays, group size and text digest of every document."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text"))
    found = exact_duplicates(docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256)))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
