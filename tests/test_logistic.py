"""Logistic fits: maxima checked by their score equations, and data without a maximum."""

from __future__ import annotations

import numpy as np
import pytest

from boxline.functions import glm
from boxline.operators import logistic


def overlapping(n: int = 400) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 2)) * [1.0, 1000.0]
    return x, (x[:, 0] - x[:, 1] / 1000 + rng.logistic(size=n) > 0).astype(float)


def score(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood, which is zero at its maximum."""
    design = np.column_stack([np.ones(len(y)), x])
    return design.T @ (y - 1.0 / (1.0 + np.exp(-(design @ beta)))) / np.abs(design).sum(axis=0)


def test_fit_solves_the_score_equations_with_and_without_a_distant_row(spark):
    x, y = overlapping()
    for rows in (x, np.vstack([x, [5000.0, 0.0]])):
        labels = np.append(y, [1.0] * (len(rows) - len(y)))
        kept, beta, exists = glm.fit_full(rows, labels)
        assert exists and kept == [0, 1] and np.abs(score(rows, labels, beta)).max() < 1e-9
        table = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(rows, labels)], "a double, b double, won int")
        whole = [r["estimate"] for r in logistic.logistic_regression(table, "won", ["a", "b"]).collect()]
        assert whole == pytest.approx(beta.tolist(), rel=1e-6)


def test_standard_errors_of_a_two_by_two_table(spark):
    """One 0/1 feature: the log odds ratio has variance 1/a + 1/b + 1/c + 1/d."""
    cells = {(0, 0): 30, (0, 1): 10, (1, 0): 12, (1, 1): 28}
    table = spark.createDataFrame([k for k, n in cells.items() for _ in range(n)], "x int, won int")
    intercept, slope = logistic.logistic_regression(table, "won", ["x"]).collect()
    assert intercept["estimate"] == pytest.approx(np.log(10 / 30))
    assert slope["estimate"] == pytest.approx(np.log(28 / 12) - np.log(10 / 30))
    assert slope["std_error"] == pytest.approx(sum(1 / n for n in cells.values()) ** 0.5)


@pytest.mark.parametrize("won, infimum", [([0, 0, 0, 1, 1, 1], 0.0), ([0, 0, 1, 0, 1, 1], None), ([0, 0, 0, 0, 0, 0], 0.0)])
def test_estimates_are_missing_only_without_a_finite_maximum(spark, won, infimum):
    table = spark.createDataFrame([(float(i), w) for i, w in enumerate(won)], "x double, won int")
    rows = logistic.logistic_regression(table, "won", ["x"]).collect()
    assert all((r["estimate"] is None) == (infimum is not None) for r in rows)
    if infimum is not None:
        assert rows[0]["residual_deviance"] == infimum


def test_partly_separated_labels_reach_the_infimum_of_the_deviance():
    """x = 0 holds two wins and two losses, which no slope tells apart; x = 1 holds wins only."""
    x, y = np.array([[0.0]] * 4 + [[1.0]] * 3), np.array([0.0, 1, 0, 1, 1, 1, 1])
    _, dev, exists = glm.fit_logistic(np.hstack([np.ones((7, 1)), x])[None], y)
    assert not exists[0] and dev[0] == pytest.approx(8 * np.log(2), abs=1e-8)


def test_the_earliest_of_several_separating_features_is_selected():
    rng = np.random.default_rng(1)
    y = np.repeat([0.0, 1.0], 30)
    x = np.column_stack([rng.normal(size=60), y * 0.001 + rng.uniform(0, 0.0005, 60), y * 900 + rng.uniform(0, 5, 60), y])
    steps = glm.forward_select(x, y)
    assert [s[1] for s in steps] == [None, 1] and steps[1][2] == 0.0


def test_fits_of_subsets_equal_single_fits():
    rng = np.random.default_rng(5)
    X = rng.normal(size=(60, 4))
    X[:, 3] = 2.0 * X[:, 0]
    y = (X[:, 0] + rng.normal(size=60) > 0).astype(float)
    used = np.vstack([np.ones(60, dtype=bool), np.arange(60) % 10 != np.arange(10)[:, None], np.where(y > 0.5, X[:, 1] > 0, X[:, 1] < 0)])
    odds, found = glm.fit_subsets(X, y, used)
    assert found.tolist() == [True] * 11 + [False]
    for rows, got in zip(used[:11], odds):
        kept, beta, exists = glm.fit_full(X[rows], y[rows])
        assert exists and kept == [0, 1, 2]
        assert np.allclose(got, beta[0] + X[:, kept] @ beta[1:], atol=1e-8)
