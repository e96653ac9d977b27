"""Small document tables for the operators; all texts are made up for the tests."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts that any operator must take: null, empty, blank, odd characters, one word, very long, copies.
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "two words", "naïve Σίσυφος 日本語 🎉́", "\x00\x01 null bytes \x1c",
    "word " * 30_000, "x" * 50_000, "same text here again and again", "same text here again and again", "!!! ??? ...",
]


def prose(seed: int, words: int, vocabulary: int = 800) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.7)) % vocabulary}" for _ in range(words))


def table(spark, texts, schema=DOCS):
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
