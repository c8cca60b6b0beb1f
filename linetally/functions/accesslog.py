"""Column expressions over combined-format access-log lines.

A line is split on every single space with no regard for quotes, after its
trailing spaces are removed; empty tokens from doubled spaces are kept and
shift later fields. Token positions count from 0:

    0 client address, 1 ident, 3 ``[time``, 4 ``zone]``, 6 path with query,
    8 status, 9 bytes, 10 referer (quotes kept), 11 and 12 the first two
    agent words.

A line is complete with at least 12 tokens and valid when, in addition, its
status is a base-10 integer below 400 (redirects count as valid).

Times are wall-clock times as written: the zone is ignored, so hours do not
depend on the session time zone. They are assembled from their parts with
zone-free functions instead of a pattern parser, which would read text in
the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.numbers import parse_bigint, parse_int

MIN_TOKENS = 12

# English three-letter month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# dd/Mon/yyyy:HH:mm:ss and nothing else around it, no line break either (a one-digit day is padded first).
PADDED_WALL_CLOCK = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Zone token: +hhmm or -hhmm followed by the closing bracket.
ZONE = r"^([+-])([0-9]{2})([0-9]{2})\]\z"


def tokens(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.rtrim(line), " ", -1)


def token(toks: Column, i: int) -> Column:
    """Token i, or NULL past the end (no error under ANSI mode)."""
    return F.get(toks, i)


def complete(toks: Column) -> Column:
    return F.size(toks) >= MIN_TOKENS


def status(toks: Column) -> Column:
    return F.when(complete(toks), parse_int(token(toks, 8)))


def is_valid(toks: Column) -> Column:
    st = parse_int(token(toks, 8))
    return complete(toks) & F.coalesce(st < 400, F.lit(False))


def field(toks: Column, i: int) -> Column:
    """Token i of a complete line, NULL otherwise."""
    return F.when(complete(toks), token(toks, i))


def user_agent(toks: Column) -> Column:
    """Tokens 11 and 12 joined by a space, or token 11 alone."""
    return F.when(complete(toks),
                  F.when(F.size(toks) > MIN_TOKENS, F.concat_ws(" ", token(toks, 11), token(toks, 12)))
                  .otherwise(token(toks, 11)))


def time_local(toks: Column) -> Column:
    """Token 3 without its first character (the opening bracket)."""
    return F.when(complete(toks), F.substring(token(toks, 3), 2, 1 << 30))


def wall_clock(time_text: Column) -> Column:
    """``d/Mon/yyyy:HH:mm:ss`` as TIMESTAMP_NTZ, NULL unless the text has
    exactly that shape and names a real calendar date and time of day.
    Month names are matched without regard to case.

    A one-digit day is padded so every field sits at a fixed position; one
    regular expression checks the shape and plain substrings do the rest.
    """
    padded = F.when(F.length(time_text) == 19, F.concat(F.lit("0"), time_text)).otherwise(time_text)
    shaped = padded.rlike(PADDED_WALL_CLOCK)
    at = F.instr(F.lit("".join(MONTHS)), F.lower(F.substring(padded, 4, 3)))
    month = F.when(at % 3 == 1, ((at + 2) / 3).cast("int"))

    def num(pos: int, width: int) -> Column:
        return F.substring(padded, pos, width).try_cast("int")

    second = num(19, 2)
    return F.when(shaped & (second < 60),
                  F.try_make_timestamp_ntz(num(8, 4), month, num(1, 2), num(13, 2), num(16, 2), second))


def wall_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-free timestamp.

    Casting TIMESTAMP_NTZ to text never consults the session zone, whereas
    ``date_format`` and ``date_trunc`` go through it and move wall-clock
    times that fall in a daylight-saving gap.
    """
    return ts.cast("string")


def hour_bucket(ts: Column) -> Column:
    """``yyyyMMddHH`` of a zone-free timestamp."""
    return F.regexp_replace(F.substring(wall_text(ts), 1, 13), "[- ]", "")


def hour_of_day(ts: Column) -> Column:
    return F.substring(wall_text(ts), 12, 2)


def hour_start(ts: Column) -> Column:
    """The zone-free timestamp truncated to its hour."""
    return F.concat(F.substring(wall_text(ts), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def calendar_day(ts: Column) -> Column:
    return ts.cast("date")


def zone_offset_seconds(zone_token: Column) -> Column:
    """Seconds east of UTC from a ``+hhmm]`` token, NULL when it does not read."""
    sign = F.when(F.substring(zone_token, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(zone_token, 2, 2).try_cast("int")
    mm = F.substring(zone_token, 4, 2).try_cast("int")
    return F.when(zone_token.rlike(ZONE), sign * (hh * 3600 + mm * 60))


def instant(ts: Column, zone_token: Column) -> Column:
    """The UTC instant (TIMESTAMP) of a zone-free wall-clock time and its zone token."""
    wall_seconds = (F.unix_date(ts.cast("date")).cast("bigint") * 86400
                    + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))
    return F.timestamp_seconds(wall_seconds - zone_offset_seconds(zone_token))


def referer_domain(referer: Column) -> Column:
    """The log record's domain rule.

    A referer under 8 characters stays as written. Otherwise every ``"``,
    ``http://`` and ``https://`` is removed and the text is cut before its
    first ``/`` unless that ``/`` is the first character.
    """
    stripped = F.replace(F.replace(F.replace(referer, F.lit('"'), F.lit("")),
                                   F.lit("http://"), F.lit("")),
                         F.lit("https://"), F.lit(""))
    slash = F.instr(stripped, "/")
    return (F.when(F.length(referer) < 8, referer)
            .when(slash > 1, F.substring(stripped, F.lit(1), slash - 1))
            .otherwise(stripped))


def bytes_sent(toks: Column) -> Column:
    return F.when(complete(toks), parse_bigint(token(toks, 9)))
