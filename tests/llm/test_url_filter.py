"""URL rules: every rule tried on every URL must decide the same."""

from __future__ import annotations

import random

from linetally.llm.url_filter import PATTERN_RULES, SITE_RULES, Rule, RuleIndex, filter_urls


def test_longest_site_rule_decides(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://Example.NET/de/?x=/en/": ("example.net", "/de/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/x#y": ("m.example.com", "/de/x", "example.com/de/", "block"),
        "https://m.example.com/DE/x": ("m.example.com", "/DE/x", None, "allow"),
        "http://x.org/fr": ("x.org", "/fr", None, "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://net?/": ("net", "", None, "allow"),
        "http://a.org:80/fr/": ("a.org:80", "/fr/", None, "allow"),
        "http://free-bets.example.org/fr/1": ("free-bets.example.org", "/fr/1", "org/fr/", "allow"),
        "http://free-bets.example.org/en/1": ("free-bets.example.org", "/en/1", None, "block"),
        "http://a.test/help/how-to/login": ("a.test", "/help/how-to/login", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://a.net/://b.org/fr/": ("a.net", "/://b.org/fr/", "net/", "block"),
    }
    # an extra column named like a result, a repeated row and a null id
    rows = [(i, u, "old") for i, u in enumerate(urls)] + [(0, next(iter(urls)), "old"), (None, None, None)]
    out = filter_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string")).collect()
    want = [(i, *v) for i, v in enumerate(urls.values())] + [(0, *next(iter(urls.values()))), (None, "", "", None, "allow")]
    assert sorted(map(repr, (tuple(r)[:5] for r in out))) == sorted(map(repr, want))


def test_tokens_fetch_every_fitting_rule():
    rng = random.Random(5)
    pieces = ["login", "Cart", "bets", "pills", "a", "net", "org", "fr", "example", "search", "q=", "*", "^", "-", "/", ".", "?", "é", "%20"]
    texts = {"".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(300)}
    rules = [Rule(t, "block", False) for t in [*texts, *PATTERN_RULES]] + [Rule(t, "block", True) for t in SITE_RULES]
    index = RuleIndex(rules, {p: rng.randrange(9) for p in pieces})
    everything = RuleIndex([], {})
    everything.always = rules
    assert index.by_token and len(index.always) < len(rules)
    for _ in range(1500):
        url = "http://" + "".join(rng.choices([p for p in pieces if p not in "*^"], k=rng.randint(1, 12)))
        assert set(index.fitting(url)) == set(everything.fitting(url))


def test_empty_tables_give_no_verdict(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
