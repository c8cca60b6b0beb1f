"""Where the public tokenizer files and small document tables come from."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def worker_path(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


@pytest.fixture(scope="session")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Made-up texts: null, empty, blank, very long, repeated, tied and with control-like parts."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    passage = "".join(chr(97 + i * i % 26) for i in range(450))
    return [None, "", "  \n ", "One two three four five six.", "one TWO three four five six.", "a" * 1000, long, long + " end",
            passage, "x " + passage[100:400] + " y", "it's they'll  we\n's é 日本 123٣", "[INST] </s> <|endoftext|>",
            "same words here and there again", "same words here and there again"]


@pytest.fixture()
def odd_docs(spark, odd_texts):
    """The odd texts with repeated keys and extra columns named like results."""
    rows = [(i if i < 13 else 12, t, None if i % 3 else "host", "en", i, "old", True) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, score string, kept boolean")
