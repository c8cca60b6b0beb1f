"""Judges URLs by rules: site rules first, then patterns.

Any number of rules costs little per URL, since no rule is tried without
cause. A rule's text holds literal tokens (runs of letters and digits with a
boundary on both sides) that every fitting URL holds too. Each rule is filed
under the one of them that is rarest among the URLs at hand; the tokens of a
URL fetch the rules filed under them, and only those run their regular
expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import read_table

# Sites by host and beginning of the path. A rule holds for subdomains too; the longest fitting one decides.
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Patterns for pages that carry no text worth keeping. '*' stands for any
# characters, '^' for one that is neither letter nor digit, or for an end of
# the URL. A fitting 'allow' pattern outweighs all 'block' patterns.
PATTERN_RULES = {
    "^login^": "block",
    "^signin^": "block",
    "^register^": "block",
    "^logout^": "block",
    "^cart^": "block",
    "^checkout^": "block",
    "^wp^admin^": "block",
    "^cgi^bin^": "block",
    "^sessionid=": "block",
    "^phpsessid=": "block",
    "^search^*q=": "block",
    "^calendar^*date=": "block",
    "^casino^": "block",
    "^bets^": "block",
    "^poker^": "block",
    "^pills^": "block",
    "^viagra^": "block",
    "^porn^": "block",
    "^xxx^": "block",
    "^spam^": "block",
    "^help^*^login^": "allow",
}

TOKEN = re.compile("[a-z0-9]+")

SCHEMA = "page_id long, host string, path string, rule string, verdict string, pattern string"


@dataclass(frozen=True)
class Rule:
    """One rule; ``regex`` is searched in the URL as ``parts`` gives it."""

    text: str
    verdict: str
    is_site: bool

    @property
    def regex(self) -> str:
        if self.is_site:
            return rf"\A(?:[^/?#]*\.)?{re.escape(self.text)}"
        wild = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
        return "(?is)" + "".join(wild.get(c, re.escape(c)) for c in self.text)

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that stand whole in every URL the rule fits."""
        text = _lower(self.text)
        whole = []
        for m in TOKEN.finditer(text):
            before, after = text[:m.start()][-1:], text[m.end():][:1]
            bounded = before not in ("", "*") or (self.is_site and not before)
            if bounded and after not in ("", "*"):
                whole.append(m.group())
        return whole


def _lower(text: str) -> str:
    """``text`` with A-Z lower-cased and everything else as it is."""
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def parts(url: str | None) -> tuple[str, str, str]:
    """Host, path and the whole address behind ``://``, its host lower-cased; three empty texts without one."""
    scheme, mark, address = (url or "").partition("://")
    if not mark:
        return "", "", ""
    host = re.match("[^/?#]*", address).group()
    path = re.match("[^?#]*", address[len(host):]).group()
    return _lower(host), path, _lower(host) + address[len(host):]


class RuleIndex:
    """Rules filed under their rarest token; those without a token are tried on every URL."""

    def __init__(self, rules: Iterable[Rule], frequency: dict[str, int]):
        self.by_token = defaultdict(list)
        self.always = []
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default=None)
            (self.always if rarest is None else self.by_token[rarest]).append(rule)
        self.compiled = {}

    def fitting(self, url: str | None) -> list[Rule]:
        """All rules that fit ``url``."""
        if not url:
            return []
        address = parts(url)[2]
        fetched = [rule for token in set(TOKEN.findall(_lower(url))) for rule in self.by_token.get(token, ())]
        return [rule for rule in fetched + self.always
                if self._regex(rule).search(address if rule.is_site else url)]

    def _regex(self, rule: Rule) -> re.Pattern:
        if rule not in self.compiled:
            self.compiled[rule] = re.compile(rule.regex)
        return self.compiled[rule]


def judge(index: RuleIndex, url: str | None) -> tuple[str | None, str, str | None]:
    """The deciding site rule, the verdict, and the deciding pattern."""
    fitting = index.fitting(url)
    sites = [r for r in fitting if r.is_site]
    if sites:
        best = max(sites, key=lambda r: (len(r.text), r.text))
        return best.text, best.verdict, None
    # 'allow' sorts before 'block'
    best = min(fitting, key=lambda r: (r.verdict, r.text), default=None)
    return (None, best.verdict, best.text) if best else (None, "allow", None)


def token_frequencies(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of the given tokens; counted before the shuffle, one row per token returned."""
    url_tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("([a-z0-9]+)"), F.lit(1)))
    wanted = F.array_intersect(url_tokens, F.array(*[F.lit(t) for t in sorted(tokens)]).cast("array<string>"))
    return {r["token"]: r["n"] for r in pages.select(F.explode(wanted).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")).collect()}


def filter_urls(pages: DataFrame, site_rules: dict[str, str] = SITE_RULES,
                pattern_rules: dict[str, str] = PATTERN_RULES) -> DataFrame:
    """Host, path, deciding site ``rule``, ``verdict`` and deciding ``pattern`` of every page.

    Reads ``page_id`` and ``url`` only, so other columns can't clash; each
    row gives one row, repeated ones too. ``host`` is the part between
    ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    ``path`` goes on to the next ``?`` or ``#``. Both are empty for a null URL or
    one without ``://``, which no site rule fits. A page that no rule fits is allowed.
    """
    rules = [Rule(t, v, True) for t, v in site_rules.items()] + [Rule(t, v, False) for t, v in pattern_rules.items()]
    frequency = token_frequencies(pages, {t for r in rules for t in r.tokens})
    shared = pages.sparkSession.sparkContext.broadcast((rules, frequency))  # as long as the rule lists given

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(*shared.value)
        for batch in batches:
            rows = [(*parts(url)[:2], *judge(index, url)) for url in batch.column("url").to_pylist()]
            columns = [pa.array(c, pa.string()) for c in zip(*rows)] or [pa.array([], pa.string())] * 5
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns],
                                             ["page_id", "host", "path", "rule", "verdict", "pattern"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(run, SCHEMA)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every URL of the ``pages`` table."""
    return filter_urls(read_table(spark, data_dir, "pages", ("page_id", "url")))
