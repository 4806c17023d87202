"""The robust core against exhaustive search, and errors planted in made-up rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from boxline.operators import outliers


def frame(spark, x: np.ndarray):
    names = [f"f{i}" for i in range(x.shape[1])]
    rows = [(i, "t", *map(float, r)) for i, r in enumerate(x)] + [(-1, "t", None, *[1.0] * (x.shape[1] - 1))]
    return spark.createDataFrame(rows, "GAME_ID long, TEAM string, " + ", ".join(f"{n} double" for n in names)).repartition(3), names


def test_core_has_the_least_determinant(spark):
    x = np.random.default_rng(3).normal(size=(15, 3)) * [1, 50, 0.01]
    x[:4] += [9, 400, -0.3]
    size = (15 + 4) // 2
    least = min(np.linalg.det(np.cov(x[list(own)], rowvar=False)) for own in combinations(range(15), size))
    found = {r.GAME_ID: r for r in outliers.box_score_outliers(*frame(spark, x)).collect()}
    core = [i for i, r in found.items() if r.core]
    assert len(found) == 15 and len(core) == size and np.linalg.det(np.cov(x[core], rowvar=False)) <= 1.01 * least
    assert max(found[i].distance for i in core) <= min(r.distance for r in found.values() if not r.core)
    away = x - x[core].mean(axis=0)
    plain = np.einsum("ij,ij->i", away @ np.linalg.inv(np.cov(x[core], rowvar=False)), away)
    assert np.allclose([found[i].distance for i in range(15)], plain * outliers.MEDIAN_DISTANCE / np.median(plain))


def test_many_alike_errors_are_found(spark):
    """A fifth of the rows holds the same planted error, which distorts the plain covariance enough to hide them."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 13)) @ rng.normal(size=(13, 13))
    x[:120] += 100
    found = {r.GAME_ID: r.outlier for r in outliers.box_score_outliers(*frame(spark, x)).collect()}
    assert all(found[i] for i in range(120)) and np.mean([found[i] for i in range(120, 600)]) < 0.05


def test_rows_in_a_plane_have_no_distance(spark):
    x = np.random.default_rng(5).normal(size=(40, 3))
    x[:30, 2] = x[:30, 0] + x[:30, 1]
    assert {(r.core, r.distance, r.outlier) for r in outliers.box_score_outliers(*frame(spark, x)).collect()} == {(None, None, None)}
    assert outliers.box_score_outliers(*frame(spark, x[:0])).count() == 0


def test_sample_is_the_same_after_most_rows_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(outliers, "SAMPLE_ROWS", 2_000)
    rows = spark.range(50_000).selectExpr("id AS GAME_ID", "'t' AS TEAM").repartition(20)
    keys = ["GAME_ID", "TEAM"]
    first = rows.orderBy(F.xxhash64(*keys)).limit(2_000)
    assert {r.GAME_ID for r in outliers.sampled(rows, keys, 50_000).collect()} == {r.GAME_ID for r in first.collect()}
    assert outliers.front(rows, keys, 50_000).count() < 2_500
    assert outliers.front(rows, keys, 1_000).count() == 50_000
