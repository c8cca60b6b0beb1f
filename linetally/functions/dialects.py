"""Column expressions for the two-field line dialects and adjacency lines.

Each parser returns a dict of columns including ``outcome``: ``ok`` for a
line that parses, ``skipped`` for a line without tokens where the dialect
ignores such lines, and ``malformed`` otherwise. Nothing here raises on bad
input, so one bad line can never fail a job.

==============  ====================================  =============================
dialect         separator                             columns
==============  ====================================  =============================
score           runs of white space                   name string, score int
measure         runs of tabs, empty fields dropped    name string, total bigint
int_pair        runs of white space                   first int, second int (0 if absent)
text_pair       every single space                    first string, second int
==============  ====================================  =============================

"White space" is space, tab, CR, LF and form feed; leading and trailing
white space is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.numbers import col, parse_bigint, parse_int

WHITE = r"[ \t\r\n\f]+"
EDGE_WHITE = r"^[ \t\r\n\f]+|[ \t\r\n\f]+$"

OK, SKIPPED, MALFORMED = "ok", "skipped", "malformed"


def white_tokens(line: Column | str) -> Column:
    """Tokens separated by runs of white space; empty array for a blank line."""
    body = F.regexp_replace(col(line), EDGE_WHITE, "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, WHITE, -1))


def score(line: Column | str) -> dict[str, Column]:
    t = white_tokens(line)
    value = parse_int(F.get(t, 1))
    outcome = F.when(F.size(t) == 0, SKIPPED).when(value.isNull(), MALFORMED).otherwise(OK)
    return {"outcome": outcome, "name": F.get(t, 0), "score": value}


def measure(line: Column | str, sep: str = "\t") -> dict[str, Column]:
    """Name and 64-bit total; ``sep`` (tab by default) may be overridden for
    files written with another single-character separator."""
    fields = F.filter(F.split(col(line), _literal_pattern(sep), -1), lambda x: x != "")
    total = parse_bigint(F.trim(F.get(fields, 1)))
    outcome = F.when(total.isNull(), MALFORMED).otherwise(OK)
    return {"outcome": outcome, "name": F.get(fields, 0), "total": total}


def _literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def int_pair(line: Column | str) -> dict[str, Column]:
    t = white_tokens(line)
    first = parse_int(F.get(t, 0))
    second = F.when(F.size(t) >= 2, parse_int(F.get(t, 1))).otherwise(F.lit(0))
    outcome = (F.when(F.size(t) == 0, SKIPPED)
               .when(first.isNull() | second.isNull(), MALFORMED).otherwise(OK))
    return {"outcome": outcome, "first": first, "second": second}


def text_pair(line: Column | str) -> dict[str, Column]:
    t = F.split(F.rtrim(col(line)), " ", -1)
    second = parse_int(F.get(t, 1))
    outcome = F.when(second.isNull(), MALFORMED).otherwise(OK)
    return {"outcome": outcome, "first": F.get(t, 0), "second": second}


def adjacency(line: Column | str) -> dict[str, Column]:
    """Owner and its distinct friends sorted by code point; blank lines skipped."""
    t = white_tokens(line)
    friends = F.array_sort(F.array_distinct(F.slice(t, F.lit(2), F.greatest(F.size(t) - 1, F.lit(0)))))
    outcome = F.when(F.size(t) == 0, SKIPPED).otherwise(OK)
    return {"outcome": outcome, "owner": F.get(t, 0), "friends": friends, "tokens": F.size(t)}


DIALECTS = {"score": score, "measure": measure, "int_pair": int_pair, "text_pair": text_pair,
            "adjacency": adjacency}
