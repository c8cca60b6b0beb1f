"""Which items are most alike by the visitors they share.

Two items are compared by ``shared^2 / (visitors of one * visitors of the
other)``. Pairs are counted by expanding each visitor's items, whose number
grows with the square of a visitor's items; a crawler that fetches every page
would pair every page with every other. The few widest visitors are therefore
never expanded. Each item keeps one bit per wide visitor instead, and pairs
that share nobody else are ranked between the distinct bit patterns, of which
there are at most ``2^WIDE_VISITORS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.graph import pairs_of_members
from linetally.operators.ordering import top_n_per_group
from linetally.session import materialize

WIDE_VISITORS = 8


def _patterns(items: DataFrame, k: int) -> DataFrame:
    """Per bit pattern, the ``k + 1`` items that come first for items of that pattern.

    For an item whose only shared visitors are wide ones, its own number of
    visitors doesn't change the order of the others, so one ranking serves
    all items of a pattern; one more than ``k`` makes up for the item itself.
    Of the items of one pattern only the first ``k + 1`` can be among them.
    """
    wide = items.where("wide > 0")
    first = top_n_per_group(wide, ["wide"], k + 1, [F.col("visitors").asc(), F.col("item").asc()], "_pos")
    bits = F.explode(F.array_compact(F.array(*[F.when(F.col("wide").bitwiseAND(1 << i) != 0, i)
                                               for i in range(WIDE_VISITORS)]))).alias("bit")
    own = wide.select("wide").distinct().select(F.col("wide").alias("of"), bits)
    shared = (own.join(first.select(F.struct("item", "visitors", "wide").alias("other"), bits), "bit")
              .groupBy("of", "other").agg(F.count(F.lit(1)).alias("shared")))
    rank = [(F.col("shared") * F.col("shared") / F.col("other.visitors")).desc(), F.col("other.item").asc()]
    return top_n_per_group(shared, ["of"], k + 1, rank, "_pos").select("of", "other")


def related_items(visits: DataFrame, item: str, visitor: str, k: int = 5) -> DataFrame:
    """The ``k`` items most alike to each item: ``item, pos, related, shared, score``.

    Repeated visits change nothing. Ties go by code point; items that share
    no visitor with another are absent.
    """
    visits = materialize(visits.select(F.col(item).alias("item"), F.col(visitor).alias("visitor")).distinct(), "visits")
    widest = [r["visitor"] for r in visits.groupBy("visitor").count()
              .orderBy(F.desc("count"), "visitor").limit(WIDE_VISITORS).collect()]
    bit = F.lit(0)
    for i, name in enumerate(widest):
        bit = F.when(F.col("visitor").eqNullSafe(name), 1 << i).otherwise(bit)
    marked = visits.withColumn("bit", bit)
    items = materialize(marked.groupBy("item").agg(F.count(F.lit(1)).alias("visitors"), F.sum("bit").alias("wide")), "visited-items")

    members = marked.where("bit = 0").join(items, "item").select("visitor", F.struct("item", "visitors", "wide").alias("m"))
    counted = pairs_of_members(members, "visitor", "m", a="a", b="b").select("a", "b", F.lit(1).alias("n"))
    # at most 2^WIDE_VISITORS patterns with k + 1 items each
    ranked = F.broadcast(_patterns(items, k))
    me = F.struct("item", "visitors", "wide")
    others = (items.join(ranked, F.col("wide") == F.col("of")).where(F.col("item") != F.col("other.item"))
              .select(F.least(me, "other").alias("a"), F.greatest(me, "other").alias("b"), F.lit(0).alias("n")))
    pairs = counted.unionByName(others).groupBy("a", "b").agg(F.sum("n").alias("n"))
    shared = (F.col("n") + F.bit_count(F.col("a.wide").bitwiseAND(F.col("b.wide")))).cast("bigint")
    scored = pairs.select("a", "b", shared.alias("shared")).select(
        "a", "b", "shared", (F.col("shared") * F.col("shared") / (F.col("a.visitors") * F.col("b.visitors"))).alias("score"))
    both = scored.select("shared", "score", F.explode(F.array(F.struct(F.col("a.item").alias("item"), F.col("b.item").alias("related")),
                                                              F.struct(F.col("b.item").alias("item"), F.col("a.item").alias("related"))))
                         .alias("p")).select("p.item", "p.related", "shared", "score")
    return top_n_per_group(both, ["item"], k, [F.col("score").desc(), F.col("related").asc()]).select(
        "item", "pos", "related", "shared", "score")
