"""Approximate and heavy-hitter reports over the access log.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), merged
map-side, so neither the de-duplication of re-sent lines nor an exact
distinct shuffle is needed: copies carry the same address and do not change
a distinct count. These sketches start as a short list of hashes and grow
to a fixed 2^lg_k registers only for large groups, which keeps the many
paths requested a handful of times (unique query strings) cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.weblog import LOG_RECORDS_SQL, parsed_lines
from linetally.session import materialize
from linetally.sources.tables import one_per_key

# log2 of the sketch's register count: 4096 registers give a relative
# standard error of about 1.6%, and small groups stay exact in list form.
SKETCH_LG_K = 12


def distinct_estimate(column: str, lg_k: int = SKETCH_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("bigint")


def approx_page_visitors(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    valid = parsed_lines(spark, data_dir, with_time=False).where("valid")
    return valid.groupBy("request").agg(distinct_estimate("remote_addr", lg_k).alias("visitors"))


def approx_hourly_visitors(spark: SparkSession, data_dir: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    valid = parsed_lines(spark, data_dir).where("valid")
    return valid.groupBy("hour").agg(distinct_estimate("remote_addr", lg_k).alias("visitors"))


def heavy_hitter_addresses(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses sending at least ``share`` of the valid lines, with counts.

    Counts are exact per address (map-side combined, so a crawler's many
    lines cost one small row per task); the threshold needs the total, one
    number, taken from the per-address counts.
    """
    valid = one_per_key(parsed_lines(spark, data_dir, with_time=False).where("valid")
                        .select("file", "offset", "remote_addr"))
    counts = materialize(valid.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("hits")), "address-hits")
    total = counts.agg(F.sum("hits")).first()[0] or 0
    return counts.where(F.col("hits") >= F.lit(share * total))


# Reference SQL (DuckDB dialect) for the exact heavy hitters.
HEAVY_HITTER_ADDRESSES_SQL = "WITH " + LOG_RECORDS_SQL + """
, c AS (SELECT remote_addr, count(*) AS hits FROM rec WHERE valid GROUP BY remote_addr)
SELECT remote_addr, hits FROM c WHERE hits >= 0.01 * (SELECT sum(hits) FROM c)"""
