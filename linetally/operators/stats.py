"""Per-name score statistics: means, summaries, ranks and quantiles.

Every statistic is a built-in aggregate with a map-side partial step, so a
name holding a third of all lines is summed by many tasks before its one
final merge; sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.numbers import truncated_mean
from linetally.operators.joins import checked_broadcast
from linetally.operators.ordering import running_total
from linetally.session import materialize


def average_score(scores: DataFrame) -> DataFrame:
    """Integer mean per name, truncated toward zero."""
    agg = scores.groupBy("name").agg(F.sum(F.col("score").cast("bigint")).alias("_sum"),
                                     F.count(F.lit(1)).alias("_n"))
    return agg.select("name", truncated_mean("_sum", "_n").alias("average"))


def score_summary(scores: DataFrame) -> DataFrame:
    agg = scores.groupBy("name").agg(F.count(F.lit(1)).alias("scores"), F.min("score").alias("low"),
                                     F.max("score").alias("high"),
                                     F.sum(F.col("score").cast("bigint")).alias("total"))
    return agg.withColumn("average", truncated_mean("total", "scores"))


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank by ``value``, highest first: 1 + rows with a higher value.

    Rows collapse to one row per distinct value with its count; a running
    total over those values in descending order gives each value's rank,
    which joins back on the value. No step gathers all rows in one task.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_total(counts, [F.col(value).desc()], "_n", "_through")
    ranks = ranks.select(value, (F.col("_through") - F.col("_n") + 1).alias(rank_col))
    return df.join(ranks, value)


def score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per name.

    ``percentile_approx`` keeps a mergeable summary per name with rank
    error at most count / accuracy, and returns a score of that name.
    """
    return scores.groupBy("name").agg(
        F.count(F.lit(1)).alias("scores"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"),
    ).select("name", "scores", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of a bigint column per group: ``group``, ``low`` and ``high``, the two middle values.

    They are equal where the group has an odd number of values. Equal values
    are first counted, then the middle ones are found 16 bits at a time, from
    the highest: a group has at most 65,536 different values of those bits,
    so no task holds all values of a large group.
    """
    counted = materialize(values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")), "counted-values")
    size = counted.groupBy(group).agg(F.sum("n").alias("size"))
    middle = F.explode(F.array(F.struct(F.lit("low").alias("side"), F.expr("(size + 1) div 2").alias("place")),
                               F.struct(F.lit("high").alias("side"), F.expr("size div 2 + 1").alias("place")))).alias("m")
    sought = size.select(group, middle).select(group, "m.side", "m.place", F.lit(None).cast("bigint").alias("top"))
    for bits in (48, 32, 16, 0):
        # values whose higher bits are those found so far, counted by their next 16 bits
        here = F.lit(None).cast("bigint") if bits == 48 else F.shiftright(value, bits + 16)
        near = (counted.select(group, F.shiftright(value, bits).alias("next"), here.alias("_top"), "n")
                .groupBy(group, "_top", "next").agg(F.sum("n").alias("n"))
                .withColumnRenamed(group, "_group"))
        through = F.sum("n").over(Window.partitionBy(group, "side").orderBy("next"))
        found = (checked_broadcast(sought).join(near, (F.col(group) == F.col("_group")) & F.col("top").eqNullSafe(F.col("_top")))
                 .withColumn("through", through).where((F.col("through") >= F.col("place")) & (F.col("through") - F.col("n") < F.col("place"))))
        sought = materialize(found.select(group, "side", (F.col("place") - F.col("through") + F.col("n")).alias("place"),
                                          F.col("next").alias("top")), "middle-values")
    return sought.groupBy(group).agg(F.max(F.when(F.col("side") == "low", F.col("top"))).alias("low"),
                                     F.max(F.when(F.col("side") == "high", F.col("top"))).alias("high"))
