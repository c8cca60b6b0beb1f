"""Strict integer parsing and integer arithmetic as column expressions.

Text is accepted as an integer only when it is a run of ASCII digits with an
optional leading sign and nothing else: no surrounding blanks, no fraction,
no exponent. Values that do not fit the target width give NULL. Spark's own
``try_cast`` is more lenient (it trims blanks), so the shape is checked with
a regular expression first; both steps stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $, which also matches before a final line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """32-bit integer from text, or NULL when malformed or out of range."""
    text = col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_bigint(text: Column | str) -> Column:
    """64-bit integer from text, or NULL when malformed or out of range."""
    text = col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean rounded toward zero (-3.5 gives -3) as a 32-bit int.

    ``div`` divides 64-bit integers exactly and truncates toward zero, unlike
    ``floor`` of a double; the mean of 32-bit values always fits 32 bits.
    """
    return F.call_function("div", col(total).cast("bigint"), col(count).cast("bigint")).cast("int")
