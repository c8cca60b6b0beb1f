"""Placing rows before steps whose output dwarfs their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the session's shuffle partition count.

    Adaptive execution sizes partitions by their input bytes, so a small
    input that fans out (pair expansion, two-hop joins) would be coalesced
    into a few tasks that then produce nearly all the output. An explicit
    partition count is kept as given; on a cluster it is the count sized
    for the cluster.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    n = int(setting) if str(setting).isdigit() else 200
    return df.repartition(n, *[F.col(k) for k in keys])
