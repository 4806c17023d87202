"""The moment matrix, the column-independence test and cache handling, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxline.functions import glm
from boxline.functions.columns import DIGITS_PATTERN
from boxline.operators.moments import exact_quantiles, moments, persisted
from boxline.operators.roc import roc_auc, roc_curve


def _qr_independent(X: np.ndarray, tol: float = 1e-7) -> list[int]:
    """Left-to-right independence by a fresh QR factorisation per candidate."""
    design = np.ones((X.shape[0], 1))
    kept = []
    for j in range(X.shape[1]):
        if glm.adds_rank(design, X[:, j:j + 1], tol)[0]:
            kept.append(j)
            design = np.hstack([design, X[:, j:j + 1]])
    return kept


def test_independent_columns_match_qr_definition():
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 4))
    # Odd columns: a constant (dependent on the intercept), a sum of two
    # earlier columns, an all-zero column, an exact copy and a scaled copy.
    X = np.column_stack([base[:, 0], np.full(40, 3.0), base[:, 1], base[:, 0] + base[:, 1],
                         np.zeros(40), base[:, 2], base[:, 2].copy(), 1e6 * base[:, 3]])
    assert glm.independent_columns(X) == _qr_independent(X) == [0, 2, 5, 7]
    for rows in (1, 2, 3, 8):
        sub = X[:rows]
        assert glm.independent_columns(sub) == _qr_independent(sub)
    assert glm.independent_columns(X[:0]) == []


def test_moments_match_numpy_with_and_without_groups(spark):
    rng = np.random.default_rng(11)
    n = 300
    data = np.column_stack([rng.integers(0, 3, n), 1e4 + rng.normal(size=n), rng.normal(size=n),
                            rng.integers(0, 20, n).astype(float)])
    rows = [(int(g), float(a), float(b), float(c)) for g, a, b, c in data]
    # One row with a missing value, which every complete-row statistic must skip.
    rows.append((1, None, 2.0, 3.0))
    df = spark.createDataFrame(rows, "g int, a double, b double, c double").repartition(5)
    cols = ["a", "b", "c"]

    def check(m, x):
        centred = x - x.mean(axis=0)
        assert m.n == len(x)
        assert np.allclose(m.mean, x.mean(axis=0), rtol=1e-12, atol=1e-12)
        assert np.allclose(m.cross, centred.T @ centred, rtol=1e-9, atol=1e-8)

    check(moments(df, cols), data[:, 1:])
    per_group = moments(df, cols, grouping=[F.col("g")])
    assert sorted(per_group) == [(0,), (1,), (2,)]
    for (g,), m in per_group.items():
        check(m, data[data[:, 0] == g][:, 1:])


def test_persisted_leaves_a_callers_cache_in_place(spark):
    df = spark.range(100).select((F.col("id") * 2).alias("x"))
    with persisted(df) as outer:
        assert outer.storageLevel.useMemory
        with persisted(outer.select("x")) as inner:
            assert inner.count() == 100
        assert outer.storageLevel.useMemory
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize("values", [
    np.concatenate([np.random.default_rng(3).normal(size=2997), [5.0, 5.0, -7.5]]),
    np.concatenate([np.full(5000, 2.0), np.arange(40.0), [1e300, -1e-300, np.inf]]), np.array([4.0]), np.array([1.0, 2.0])])
def test_exact_quantiles_match_numpy_with_ties_and_outliers(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double").repartition(3)
    probs = [0.0, 0.25, 0.5, 0.75, 0.99]
    for splits in (100, 4):
        assert np.allclose(exact_quantiles(df, "x", probs, splits), np.quantile(values, probs), rtol=0, atol=1e-12)
    assert exact_quantiles(df.limit(0), "x", probs) == [None] * 5


def test_roc_of_no_scores_and_of_billions_of_games(spark):
    none = spark.createDataFrame([(None, 1), (None, 0)], "probability double, Is_Winner int")
    curve = roc_curve(none)
    assert curve.count() == 0
    assert [tuple(r) for r in roc_auc(curve).collect()] == [(0, 0, None)]
    many = 5_000_000_000
    counts = spark.createDataFrame([(0.9, many, 0, many, 0), (0.1, many, many, 0, many)], "threshold double, tp long, fp long, pos long, neg long")
    assert [tuple(r) for r in roc_auc(counts).collect()] == [(many, many, 1.0)]


def test_roc_curve_counts_every_threshold(spark):
    """Few distinct scores, so that many ranges stay empty."""
    rng = np.random.default_rng(4)
    scores, won = rng.integers(0, 7, 300) / 7, rng.integers(0, 2, 300)
    table = spark.createDataFrame(list(zip(scores.tolist(), won.tolist())), "probability double, Is_Winner int")
    found = {r["threshold"]: (r["tp"], r["fp"], r["tn"], r["fn"]) for r in roc_curve(table).collect()}
    assert found == {float(t): tuple(int(((scores >= t) == said).astype(int) @ (won == real)) for said, real in ((1, 1), (1, 0), (0, 0), (0, 1)))
                     for t in set(scores)}


def test_only_ascii_digits_count_as_digits(spark):
    texts = [("12", True), ("12\n", False), ("", False), ("1.0", False), ("\u0661", False), (" 1", False)]
    found = spark.createDataFrame(texts, "t string, digits boolean").select(F.col("t").rlike(DIGITS_PATTERN).alias("is"), "digits").collect()
    assert all(r["is"] == r["digits"] for r in found)
