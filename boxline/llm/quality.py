"""Document quality: rule statistics, hard limits, and an isolation forest over the statistics.

Each text is reduced to five counts.  Two fixed limits reject texts that are too short or mostly
repetition.  Of the rest, an isolation forest decides: random trees split the statistics of accepted
labelled documents at random values, and a document that ends in a leaf after few splits lies apart
from them.  The score above which a document is rejected is calibrated on labelled documents.

Defined results: a null or empty text has no words and fails the length limit; rows repeated in the
input are judged alike, each on its own; without labels of both kinds only the fixed limits apply.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The forest: trees, rows that each tree is grown from, and the labelled rows read at most for it.
TREES = 100
ROWS_PER_TREE = 256
LABELLED_ROWS = 40_000

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS`` of one UTF-8 text; words end at ASCII white space."""
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, WHITE_SPACE + UTF8_CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    often = np.fromiter(map(found.__getitem__, windows), dtype=np.int64, count=len(windows)) > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(often)] |= often
    return int(covered.sum())


def features(counts: pd.DataFrame) -> np.ndarray:
    """Word length, symbols, repeated lines and repeated words per word, and log length."""
    words = np.maximum(counts["n_words"].to_numpy(dtype=float), 1.0)
    rates = [counts[c].to_numpy(dtype=float) / words for c in COUNTS[1:]]
    return np.column_stack([*rates, np.log(words)])


@dataclass
class Forest:
    """Binary trees in arrays: node i has children 2i+1 and 2i+2; a leaf's feature is -1.

    Rows are compared by rank: ``grid`` holds the quantiles of every feature over the labelled rows, so a
    gap that few documents lie beyond is as wide as any other, whatever the feature's unit.
    """

    grid: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray
    depth: int
    expected: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """2^(-mean path length / expected length): larger for rows that few splits set apart."""
        x = ranks(self.grid, x)
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                split = feature[node]
                right = x[rows, np.maximum(split, 0)] >= value[node]
                node = np.where(split < 0, node, 2 * node + 1 + right)
            total += length[node]
        return np.exp2(-total / len(self.feature) / self.expected)


def ranks(grid: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of labelled rows below each value, feature by feature."""
    return np.column_stack([np.searchsorted(g, column, side="left") for g, column in zip(grid, x.T)]) / grid.shape[1]


def path_beyond(n: int) -> float:
    """Expected further path length in a leaf that holds ``n`` rows."""
    return 0.0 if n < 2 else 2.0 * (np.log(n) + np.euler_gamma - 1.0) + 1.0 / n


def grow_forest(usual: np.ndarray, everything: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE,
                seed: int = 0) -> Forest:
    """Grow isolation trees from random subsets of the ``usual`` rows.

    A node is split at a random value of its whole cell, not only of the range its rows span, so space
    that holds no usual row is cut off early.  ``everything`` fixes the ranks.
    """
    rng = np.random.default_rng(seed)
    grid = np.quantile(everything, np.linspace(0.0, 1.0, 1001), axis=0, method="lower").T.copy()
    usual = ranks(grid, usual)
    size = min(rows_per_tree, len(usual))
    depth = int(np.ceil(np.log2(max(size, 2)))) + 1
    shape = (trees, 2 ** (depth + 1) - 1)
    forest = Forest(grid, np.full(shape, -1), np.zeros(shape), np.zeros(shape), depth, max(path_beyond(size), 1.0))
    for t in range(trees):
        rows = usual[rng.choice(len(usual), size, replace=False)]
        pending = [(0, 0, rows, np.zeros(usual.shape[1]), np.ones(usual.shape[1]))]
        while pending:
            node, level, part, low, high = pending.pop()
            if level == depth or len(part) < 2:
                forest.length[t, node] = level + path_beyond(len(part))
                continue
            feature = rng.integers(usual.shape[1])
            value = rng.uniform(low[feature], high[feature])
            forest.feature[t, node], forest.value[t, node] = feature, value
            right = part[:, feature] >= value
            for child, mine in ((2 * node + 1, ~right), (2 * node + 2, right)):
                edges = low.copy(), high.copy()
                edges[1 if child % 2 else 0][feature] = value
                pending.append((child, level + 1, part[mine], *edges))
    return forest


@dataclass
class QualityModel:
    """A grown forest and the highest score that an accepted document may have."""

    forest: Forest | None
    threshold: float

    def accepts(self, counts: pd.DataFrame) -> np.ndarray:
        if self.forest is None or not len(counts):
            return np.ones(len(counts), dtype=bool)
        return self.forest.scores(features(counts)) <= self.threshold


def calibrate(scores: np.ndarray, good: np.ndarray) -> float:
    """The threshold with the largest share of good rows accepted plus bad rows rejected.

    Lies halfway between the two neighbouring scores, so that rows like the labelled ones stay on their side.
    """
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    gain = np.cumsum(np.where(good, 1.0 / good.sum(), -1.0 / (~good).sum()))
    last = np.append(scores[1:] > scores[:-1], True)
    best = int(np.argmax(np.where(last, gain, -np.inf)))
    return float(scores[best] if best + 1 == len(scores) else (scores[best] + scores[best + 1]) / 2)


def base_failed(counts: pd.DataFrame) -> np.ndarray:
    """Too few words, or more than half of them repeated."""
    words = counts["n_words"].to_numpy()
    return (words < MIN_WORDS) | (100 * counts["n_repeat_words"].to_numpy() > MAX_REPEAT_PERCENT * words)


def _counts_udf(judge: Callable[[pd.DataFrame], pd.DataFrame]):
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"

    @F.pandas_udf(schema)
    def judged(texts: pd.Series) -> pd.DataFrame:
        counts = pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")
        return judge(counts)

    return judged.asNondeterministic()  # evaluated once, however often its fields are used


def quality_verdict(text: Column, model: QualityModel) -> Column:
    """A struct of the counts, ``base_failed`` and ``kept`` for each text."""
    ship_package()

    def judge(counts: pd.DataFrame) -> pd.DataFrame:
        failed = base_failed(counts)
        return counts.assign(base_failed=failed, kept=~failed & model.accepts(counts))

    return _counts_udf(judge)(text.cast("binary"))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> QualityModel:
    """Grow and calibrate the forest from at most ``max_rows`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad).  The rows are those with the smallest hash of
    their id, so the choice doesn't depend on how the tables are split.  Half of the good rows grow the
    trees; the other half and the bad rows set the threshold.  Documents that the fixed limits reject
    take no part.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows small rows
    verdict = quality_verdict(F.col("text"), QualityModel(None, 1.0))
    counts = rows.select("doc_id", "quality", verdict.alias("v")).select("doc_id", "quality", "v.*").where("kept")
    table = counts.orderBy("doc_id", *COUNTS).limit(max_rows).toPandas()
    good = table["quality"].to_numpy() == 1
    if good.sum() < 2 or good.all():
        return QualityModel(None, 1.0)
    x = features(table)
    growing = good & (np.cumsum(good) % 2 == 0)
    forest = grow_forest(x[growing], x)
    return QualityModel(forest, calibrate(forest.scores(x[~growing]), good[~growing]))
