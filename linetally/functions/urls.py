"""Column expressions over request paths and their parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_only(request: Column | str) -> Column:
    """The request before its first ``?``, or all of it."""
    return F.substring_index(request, "?", 1)


def parameter(request: Column, name: str) -> Column:
    """Value of the first parameter called exactly ``name``; empty without ``=``, null if there is none."""
    query = F.when(F.instr(request, "?") > 0, F.substring(request, F.instr(request, "?") + 1, F.length(request)))
    own = F.get(F.filter(F.split(query, "&", -1), lambda p: F.substring_index(p, "=", 1) == name), 0)
    return F.substring(own, F.lit(len(name) + 2), F.length(own))


def percent_decoded(value: Column) -> Column:
    """A form value as text: ``+`` is a space, ``%`` and two hex digits are one byte of UTF-8.

    Null if a ``%`` lacks its digits or the bytes are not UTF-8.
    """
    pieces = F.split(F.translate(value, "+", " "), "%", -1)
    digits = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.concat(
        F.substring(p, 1, 2), F.hex(F.substring(p, F.lit(3), F.length(p)).cast("binary"))))
    text = F.unhex(F.concat(F.hex(F.get(pieces, 0).cast("binary")), F.array_join(digits, ""))).cast("string")
    return F.when(~value.rlike("%(?![0-9A-Fa-f]{2})") & F.is_valid_utf8(text), text)
