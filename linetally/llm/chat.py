r"""Chat formatting with a round trip.

A conversation is rendered as one string in which control strings mark each
turn. The text is then parsed back and compared with the source. Where they
differ, because a message itself holds something that reads as a control
string or as an escaped one, the conversation's messages are escaped and
rendered again. An escape puts a backslash after the opening bracket of every
such string, so ``[INST]`` becomes ``[\INST]`` and ``[\INST]`` becomes
``[\\INST]``; the parser takes one backslash off. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Opening and closing control string of each role's turns. Turns of any other
# role name it: [ROLE] name [TEXT] message [/ROLE].
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
OTHER_MARKS = ("[ROLE] ", " [TEXT] ", " [/ROLE]")

_CONTROL = r"/?(?:s>|SYS\]|INST\]|ROLE\]|TEXT\])"
_CONFLICT = rf"([<\[])(\\*{_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*{_CONTROL})"
_TURN = r"(?s)\[SYS\] .*? \[/SYS\]|\[INST\] .*? \[/INST\]|<s> .*? </s>|\[ROLE\] .*? \[/ROLE\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONFLICT, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _by_role(role: Column, known, other: Column) -> Column:
    out = F
    for name in MARKS:
        out = out.when(role == name, known(name))
    return out.otherwise(other)


def render(role: Column, text: Column) -> Column:
    """One turn between its control strings."""
    return _by_role(role, lambda r: F.concat(F.lit(MARKS[r][0]), text, F.lit(MARKS[r][1])),
                    F.concat(F.lit(OTHER_MARKS[0]), role, F.lit(OTHER_MARKS[1]), text, F.lit(OTHER_MARKS[2])))


def _inside(turn: Column, before: int, after: int) -> Column:
    return F.substring(turn, F.lit(before + 1), F.char_length(turn) - (before + after))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: array of ``role`` and ``text``."""
    def turn(rendered: Column) -> Column:
        out = F
        for role, (start, end) in MARKS.items():
            out = out.when(rendered.startswith(start), F.struct(
                F.lit(role).alias("role"), unescape(_inside(rendered, len(start), len(end))).alias("text")))
        start, middle, end = OTHER_MARKS
        name = F.substring_index(rendered, middle, 1)
        return out.otherwise(F.struct(
            unescape(F.substring(name, F.lit(len(start) + 1), F.char_length(name))).alias("role"),
            unescape(F.substring(rendered, F.char_length(name) + len(middle) + 1,
                                 F.char_length(rendered) - F.char_length(name) - len(middle) - len(end))).alias("text")))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), 0), turn)


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation: ``key``, ``formatted``, ``loss_spans`` and ``escaped``.

    ``turns`` has ``key``, ``order``, ``role`` and ``text``; other columns are
    ignored. ``loss_spans`` (start and length in code points) covers what the
    model should learn to write: the assistant's messages without their marks.
    A null role or text is empty. Turns without an order come first; rows that
    share a place are all kept, ordered by role and text. A conversation is one
    string, so it must fit Spark's limit for a value.
    """
    by_place = Window.partitionBy(key).orderBy(order, "role", "text")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select(key, order, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = rows.select("*", render(F.col("role"), F.col("text")).alias("plain"),
                       render(escape(F.col("role")), escape(F.col("text"))).alias("safe"))
    placed = both.select("*", F.row_number().over(by_place).alias("n"), *(
        F.coalesce(F.sum(F.char_length(c)).over(before), F.lit(0)).alias(f"{c}_at") for c in ("plain", "safe")))

    def spans(version: str) -> Column:
        start, end = map(len, MARKS["assistant"])
        return F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
            (t[f"{version}_at"] + start).alias("start"),
            (F.char_length(t[version]) - (start + end)).cast("long").alias("length")))

    def version(name: str) -> Column:
        return F.struct(F.array_join(F.transform("turns", lambda t: t[name]), "").alias("formatted"), spans(name).alias("loss_spans"))

    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    talks = placed.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct("n", "role", "text", "plain", "safe", "plain_at", "safe_at"))).alias("turns"))
    tried = talks.select(key, "turns", source.alias("source"), version("plain").alias("first"))
    chosen = tried.select(key, "source", (parse(F.col("first.formatted")) != F.col("source")).alias("escaped"), "turns", "first")
    final = chosen.select(key, "source", "escaped", F.when(F.col("escaped"), version("safe")).otherwise(F.col("first")).alias("out"))
    sure = F.when(~F.col("escaped") | (parse(F.col("out.formatted")) == F.col("source")), F.col("out.formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation doesn't survive its round trip: "), F.col(key).cast("string"))).cast("string"))
    return final.select(key, sure.alias("formatted"), "out.loss_spans", "escaped")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back, as counts and digests."""
    made = format_conversations(turns)
    read = made.select("conv_id", parse(F.col("formatted")).alias("turns"), F.char_length("formatted").cast("long").alias("formatted_chars"),
                       F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
                           F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "").alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
