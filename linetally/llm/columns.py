"""Carrying a table's other columns through an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OTHERS = "_other_columns"


def carrying_others(docs: DataFrame, needed: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` over the ``needed`` columns; all others come back unchanged, even if ``step`` adds some of their names."""
    others = [c for c in docs.columns if c not in needed]
    if not others:
        return step(docs).select(*docs.columns)
    packed = docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in others]).alias(_OTHERS))
    return step(packed).select(*[F.col(c) if c in needed else F.col(_OTHERS).getField(c).alias(c) for c in docs.columns])
