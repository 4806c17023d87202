"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boxline.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows: list[tuple], top: int, min_count: int) -> list[tuple]:
    """Expected rows for texts (text, lang)."""
    uses, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            uses[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, f in uses.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        inside = Counter()
        for p, n in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], n)
        scored = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a or not inside[p]:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def texts() -> list[tuple]:
    """Made-up texts with fixed phrases, frequent words, punctuation, one long text, nulls and repeated rows."""
    rng = random.Random(3)
    words = ["The", "of", "AND", "é", "日本", "ab", "cd#", "x y", "😀".encode("utf-16", "surrogatepass").decode("utf-16")]
    fixed = ["once upon a time", "new york", "New York City", "of the"]
    text = lambda n: "".join(rng.choice(words + fixed) + rng.choice(["", "q", "z"]) + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n", ".\v"])
                             for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "fr", None])) for _ in range(90)]
    return rows + rows[:10] + [(None, "en"), ("", None), (text(4_000), "en"), ("one", "de"), ("a b c " * 40, "und")]


@pytest.mark.parametrize("budget", [1_000_000, 40])
def test_phrases_equal_plain_counting(spark, budget):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, LANG string, words int").repartition(4)
    found = collocations(docs, F.col("text"), F.col("lang"), 50, min_count=5, budget=budget)
    assert sorted(map(tuple, found.collect())) == counted(rows, 50, 5)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(docs, F.col("text"), F.col("lang"), 5).count() == 0
