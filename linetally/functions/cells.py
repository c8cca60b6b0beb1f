"""Column expressions over decoded workbook cells.

A row's ``cells`` is an array of ``struct<col, kind, flag, number, ts, text>``
holding only the cells that were stored, in column order. ``kind`` says
which field carries the value: boolean, number, date, text, blank or error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.numbers import parse_bigint

# yyyy/MM/dd HH:mm:ss, the only text form read as a full timestamp.
SLASHED_TIMESTAMP = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def render(cell: Column) -> Column:
    """A cell as text for the tab-joined row line: booleans ``true``/``false``, dates
    ``yyyy/MM/dd HH:mm:ss``, numbers as Java's double text (``1024.0``,
    ``1.0E7``, which Spark's double-to-string cast produces), text as is,
    blanks and errors as empty text. Timestamps carry no zone, so the
    rendering does not depend on the session time zone.
    """
    kind = cell["kind"]
    return F.coalesce(
        F.when(kind == "boolean", F.lower(cell["flag"].cast("string")))
        .when(kind == "date", _slashed(cell["ts"]))
        .when(kind == "number", cell["number"].cast("string"))
        .when(kind == "text", cell["text"]),
        F.lit(""))


def _slashed(ts: Column) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` built from the zone-free text of the timestamp."""
    text = ts.cast("string")
    return F.concat(F.replace(F.substring(text, 1, 10), F.lit("-"), F.lit("/")), F.substring(text, 11, 9))


def cell_at(cells: Column, col: int) -> Column:
    """The stored cell of column ``col``, or NULL when it was not stored."""
    return F.get(F.filter(cells, lambda c: c["col"] == col), 0)


def row_line(cells: Column) -> Column:
    """Every stored cell rendered and followed by a tab, in column order."""
    ordered = F.array_sort(cells, lambda l, r: (l["col"] - r["col"]).cast("int"))
    return F.array_join(F.transform(ordered, lambda c: F.concat(render(c), F.lit("\t"))), "")


def whole_number(cell: Column) -> Column:
    """A traffic value: a number cell with a whole value, or text holding a
    base-10 integer with optional sign and surrounding spaces."""
    kind = cell["kind"]
    num = cell["number"]
    return (F.when((kind == "number") & (num == F.floor(num)), num.try_cast("bigint"))
            .when(kind == "text", parse_bigint(F.trim(cell["text"]))))


def hour_text(cell: Column) -> Column:
    """Characters 12-13 of the rendered time cell; NULL if it is shorter than 13."""
    text = render(cell)
    return F.when(cell.isNotNull() & (F.length(text) >= 13), F.substring(text, 12, 2))


def timestamp_of(cell: Column) -> Column:
    """A date cell's time, or a text cell reading exactly ``yyyy/MM/dd HH:mm:ss``
    with a real calendar date and time of day; NULL otherwise."""
    text = cell["text"]

    def part(i: int) -> Column:
        return F.regexp_extract(text, SLASHED_TIMESTAMP, i).try_cast("int")

    ss = part(6)
    parsed = F.when(text.rlike(SLASHED_TIMESTAMP) & (ss < 60),
                    F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), ss))
    return F.when(cell["kind"] == "date", cell["ts"]).when(cell["kind"] == "text", parsed)
