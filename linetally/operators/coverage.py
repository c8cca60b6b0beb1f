"""Whether all bytes of the log files have arrived.

A line covers the bytes from its offset to its newline. Bytes are missing
where a line starts beyond everything that earlier lines of its file cover,
that is, beyond their largest end. Lines are ordered within blocks of their
file, so a huge file is spread over many tasks; one summary row per block
carries the largest end from block to block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.partitioning import spread

# A task orders the lines that start within so many bytes of a file.
BLOCK_BYTES = 16_000_000


def file_completeness(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per file: lines, copies, size, missing bytes, their unbroken ranges, and when the last line arrived.

    Rows sharing ``file`` and ``offset`` are one line. An empty line covers its newline.
    """
    narrow = lines.select("file", F.floor(F.col("offset") / block_bytes).alias("block"), "offset",
                          (F.col("offset") + F.octet_length("line") + 1).alias("end"), "received_at")
    # placed by block once; finding copies and ordering lines then need no further shuffle
    once = spread(narrow, "file", "block").groupBy("file", "block", "offset").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("received_at"))
    before = Window.partitionBy("file", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = once.withColumn("covered", F.max("end").over(before))
    # within a block: its totals, and the places where lines leave bytes uncovered
    is_open = F.col("covered").isNull() | (F.col("offset") > F.col("covered"))
    blocks = placed.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("rows") - 1).alias("copies"), F.max("end").alias("size"),
        F.max("received_at").alias("last_received_at"),
        F.collect_list(F.when(is_open, F.struct("offset", "covered"))).alias("openings"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("carried", F.coalesce(F.max("size").over(earlier), F.lit(0)))
    gaps = F.filter(F.transform("openings", lambda o: o["offset"] - F.greatest(F.coalesce(o["covered"], F.lit(0)), F.col("carried"))),
                    lambda gap: gap > 0)
    counted = carried.select("file", "lines", "copies", "size", "last_received_at", gaps.alias("gaps"))
    return counted.groupBy("file").agg(
        F.sum("lines").alias("lines"), F.sum("copies").alias("copies"), F.max("size").alias("size"),
        F.sum(F.aggregate("gaps", F.lit(0).cast("bigint"), lambda a, g: a + g)).alias("missing_bytes"),
        F.sum(F.size("gaps")).cast("bigint").alias("missing_ranges"),
        F.max("last_received_at").alias("last_received_at"))
