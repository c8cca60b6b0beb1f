"""Total orders, positions and per-key file layouts.

A total order over a big table is a range exchange followed by a parallel
sort; no single task ever holds the whole table. Positions (1, 2, 3 ...)
come from that sorted layout: the sorted rows are written once to the
checkpoint folder so the sampled range bounds cannot change between passes, each partition's row
count is taken (one small row per partition), and a row's position is the
count of all earlier partitions plus its index inside its own partition.

When ties are interchangeable, the caller adds unique tie-break columns
(for line tables, ``file`` and ``offset``) so that even a value shared by a
third of all rows spreads over many range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _fixed_order(df: DataFrame, order: Sequence[Column], drop: Sequence[str] = ()) -> DataFrame:
    """Sorted rows tagged with partition and row ids, written once so the
    layout stays the same for every later pass (and survives lost
    executors). Columns in ``drop`` only served the sort and are not written."""
    ordered = df.orderBy(*order)
    kept = [c for c in df.columns if c not in set(drop)]
    tagged = ordered.select(*kept, F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_row"))
    return materialize(tagged, "sorted")


def _partition_starts(fixed: DataFrame, weight: Column) -> DataFrame:
    """Per partition, the total weight of all earlier partitions.

    The collected table has one row per partition, so its size is bounded
    by the partition count, not by the data; it is broadcast back.
    """
    spark = fixed.sparkSession
    sums = sorted((r["_part"], r["_w"]) for r in
                  fixed.groupBy("_part").agg(F.sum(weight).alias("_w")).collect())
    starts, running = [], 0
    for part, w in sums:
        starts.append((part, running))
        running += w or 0
    schema = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_start", T.LongType())])
    return F.broadcast(spark.createDataFrame(starts, schema))


def with_positions(df: DataFrame, order: Sequence[Column], tiebreak: Sequence[str] = (),
                   pos_col: str = "pos") -> DataFrame:
    """``df`` with a 1-based global position in ``order`` (then ``tiebreak``).

    The tie-break columns only balance the sort and are left out of the
    result.
    """
    fixed = _fixed_order(df, [*order, *[F.col(c).asc() for c in tiebreak]], tiebreak)
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (fixed.join(_partition_starts(fixed, F.lit(1)), "_part")
            .withColumn(pos_col, F.col("_start") + in_part + 1)
            .drop("_part", "_row", "_start"))


def running_total(df: DataFrame, order: Sequence[Column], weight: str, out_col: str) -> DataFrame:
    """``df`` with ``out_col``: the sum of ``weight`` over all rows up to and
    including this one in ``order``.

    Within a partition the sum is a window over the partition's own rows,
    which already sit in one task; the partition's start comes from the
    totals of earlier partitions.
    """
    fixed = _fixed_order(df, order)
    w = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (fixed.join(_partition_starts(fixed, F.col(weight)), "_part")
            .withColumn(out_col, F.col("_start") + F.sum(weight).over(w))
            .drop("_part", "_row", "_start"))


def top_n(df: DataFrame, n: int, order: Sequence[Column], columns: Sequence[str],
          pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with their positions 1..n.

    ``orderBy().limit()`` plans a per-partition top-n followed by one merge
    of at most ``n`` rows per partition, so no full sort happens; the
    window then numbers at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(pos_col), *columns)


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column],
                    pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n.

    The rank filter lets Spark cut each group to ``n`` rows inside every map
    task before the shuffle, so a huge group ships at most ``n`` rows per
    task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= n)


def sort_within_keys(df: DataFrame, key: str, value: str, num_files: int,
                     file_col: str = "file_no", pos_col: str = "pos") -> DataFrame:
    """Lay rows out in ``num_files`` partitions: one partition per key value,
    rows of a key adjacent and ordered by ``value``.

    Hash partitioning on the key is deterministic, so ``file_no`` and the
    in-file position are stable across retries without a checkpoint.
    """
    laid = df.repartition(num_files, key).sortWithinPartitions(key, value)
    part = F.spark_partition_id()
    in_part = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _ROW_BITS)
    return laid.select(part.alias(file_col), (in_part + 1).alias(pos_col), *df.columns)
