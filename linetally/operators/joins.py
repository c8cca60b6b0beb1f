"""Joins against side tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side table is shipped whole to every task only up to this many rows;
# beyond it the join falls back to a shuffled (sort-merge) join.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``max_rows`` rows.

    The count runs on the side table alone, which is small by design, so
    the check costs one cheap job and proves the bound instead of assuming
    it. A side table that grows past the bound still joins correctly, by a
    shuffle on the join keys.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side
