"""The chain field against enumeration of all tag sequences, and toxicity scores on texts made for the test."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from boxline.llm import toxic_spans as ts

# Invented words stand for insults.
INSULTS = ["zorkhead", "flumpish", "grobnik", "Flumper"]


def enumerated(odds: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of one sequence's tags and neighbouring pairs, by going through every sequence of tags."""
    single, pairs = np.zeros((len(odds), 2)), np.zeros((len(odds), 2, 2))
    for tags in product((0, 1), repeat=len(odds)):
        weight = np.exp(sum(o for o, t in zip(odds, tags) if t) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
        for i, tag in enumerate(tags):
            single[i, tag] += weight
            if i:
                pairs[i, tags[i - 1], tag] += weight
    total = single[0].sum()
    return single / total, pairs / total


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    lengths = [1, 5, 2, 8, 1, 3]
    odds, links = rng.normal(0, 3, sum(lengths)), rng.normal(0, 1, (2, 2))
    starts = np.cumsum(lengths) - lengths
    single, pairs = ts.marginals(odds, starts, links)
    for start, length in zip(starts, lengths):
        expected, expected_pairs = enumerated(odds[start:start + length], links)
        assert np.allclose(single[start:start + length], expected)
        assert np.allclose(pairs[start + 1:start + length], expected_pairs[1:])


def made_texts(n: int) -> list[tuple]:
    """(doc_id, text, toxic): every fifth text holds insults, and one of these has many near copies."""
    rng = random.Random(7)
    words = [a + b for a in ("ba", "ce", "di", "fo", "gu", "la") for b in ("", "m", "nor", "pel", "st", "tik")]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 90))]
        if i % 5 == 0:
            for _ in range(rng.randint(1, 3)):
                text[rng.randrange(len(text))] = rng.choice(INSULTS) + rng.choice(["", "!", ","])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    copied = rows[0][1] + " unusual words that only this text holds"
    return rows + [(n + i, f"{copied} {i}", 1) for i in range(60)]


def test_insults_are_found_in_unseen_texts(spark):
    rows = made_texts(700)
    docs = spark.createDataFrame([(i, t, 1.0, "x") for i, t, _ in rows], "doc_id long, text string, score double, SPANS string").repartition(3)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in ts.score_documents(docs, labels, F.col("doc_id") % 4 != 2).collect()}
    unseen = [(found[i], text, toxic) for i, text, toxic in rows if i % 4 == 2 and i < 700]
    assert np.mean([(r.score >= 0.3) == (toxic == 1) for r, _, toxic in unseen]) > 0.97
    for r, text, toxic in unseen:
        assert 0 <= r.score <= 1
        assert all(any(s in text[part.start:part.end] for s in INSULTS) for part in r.spans)
    assert sum(len(r.spans) > 0 for r, _, toxic in unseen if toxic) > 0.9 * sum(toxic for *_, toxic in unseen)


def test_odd_texts_and_missing_labels(spark, documents, no_documents, rows):
    labels = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int")
    found = ts.score_documents(documents, labels, F.lit(True)).collect()
    assert len(found) == len(rows) and all(r.score < 1e-9 and r.spans == [] for r in found)
    assert ts.score_documents(no_documents, labels, F.lit(True)).count() == 0
    model = ts.ToxicityModel(ts.ChainField({"gh#": 0.0, "qr": 12.0}, -6.0, np.zeros((2, 2))), np.array([-2.0, 0.5, 0.5]))
    scored = documents.select("text", ts.toxicity(F.col("text"), model).alias("found")).collect()
    for r in scored:
        words = [w.strip(ts.PUNCTUATION).lower() for w in (r.text or "").split()]
        assert (r.found.score > 0.5) == ("qr" in words) == bool(r.found.spans)
