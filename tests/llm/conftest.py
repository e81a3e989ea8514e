"""Made-up documents for the text operators; every text here is invented for the tests."""

from __future__ import annotations

import random

import pytest

VOCABULARY = ["".join(random.Random(i).choices("abcdefghijklmnop", k=3 + i % 6)) for i in range(3000)]


def prose(seed: int, n: int = 120) -> str:
    r = random.Random(seed)
    words = r.choices(VOCABULARY, k=n)
    return " ".join(w + ("\n" if r.random() < 0.05 else "") for w in words)


def frame(spark, texts, **more):
    """Rows (doc_id, text) with columns whose names operators use themselves."""
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, side int").repartition(3)


@pytest.fixture(scope="session")
def odd_texts():
    base = prose(1)
    long = " ".join(prose(i, 400) for i in range(60))
    return [None, "", " \n\t ", "a", base, base, base + " extra", prose(2), prose(2).replace(" ", "  "), "ha " * 300, long, "é日本\n語 ß" * 9, "\n".join([prose(3, 12)] * 4), prose(3, 12)]
