"""Small document table with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, fingerprint int, LINE string"


def made_documents() -> list[tuple]:
    """Made-up texts: near copies, shared lines, repeated rows, null ids and texts, and one very long text."""
    rng = random.Random(5)
    words = ["Ab", "cd", "éf", "gh#", "ij", "KL", "mn", "op<b>", "qr", "st", "日本", "uv"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "x", "y", "z"]) for _ in range(n))
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [t.upper() for t in texts[:5]] + [t + " end" for t in texts[5:12]] + texts[12:15]
    texts += [prose(8) + "\n  Shared LINE\t\n" + prose(70) + ("\nshared line" if i % 3 else "") for i in range(14)]
    texts += ["", " \t\n\n ", None, "a", "same " * 80, prose(30_000)]
    rows = [(i, t, "hot" if i % 3 else f"s{i}", 1, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, None, None, None, None), (None, texts[0], None, 1, "y"), (10**17 + 1, texts[20], "hot", 2, None)]


@pytest.fixture(scope="session")
def rows():
    return made_documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
