"""Elastic-net linear model tuned by repeated K-fold cross-validation.

Rows are assigned to a fold for each repeat by a seeded hash of their key;
one grouped Spark aggregation then yields the moment matrix of every
(repeat, fold).  Training moments are merged from the other folds, the
elastic net is fitted by covariance-update coordinate descent on them, and
held-out error follows from the held-out fold's own moments, so no fit ever
re-reads the rows.  Features are scaled by their training standard
deviation, as the model is reported on scaled features.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.operators.moments import Moments, moments

ALPHAS = (0.1, 0.55, 1.0)
# Lambda grid: the inner three points of a five-point log path from the
# smallest penalty that zeroes every coefficient (at alpha 0.5) down 1e4-fold.
LAMBDA_RATIOS = (1e-1, 1e-2, 1e-3)
FOLD_SEED = 101


def merge(parts: list[Moments]) -> Moments:
    """Combine moments of disjoint row sets (parallel update of means and cross-products)."""
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    cross = sum(p.cross + p.n * np.outer(p.mean - mean, p.mean - mean) for p in parts)
    constant = np.logical_and.reduce([p.constant for p in parts]) if parts else None
    return Moments(parts[0].columns, n, mean, cross, constant)


def _standardised(m: Moments):
    sd = np.sqrt(np.diag(m.cross)[1:] / m.n)
    sd = np.where(sd > 0, sd, 1.0)
    gram = m.cross[1:, 1:] / m.n / np.outer(sd, sd)
    cov = m.cross[1:, 0] / m.n / sd
    return sd, gram, cov


def coordinate_descent(gram: np.ndarray, cov: np.ndarray, lam: float, alpha: float,
                       tol: float = 1e-10, max_iter: int = 10000) -> np.ndarray:
    """Elastic-net coefficients on standardised features by covariance updates."""
    p = len(cov)
    b = np.zeros(p)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            r = cov[j] - gram[j] @ b + gram[j, j] * b[j]
            new = np.sign(r) * max(abs(r) - lam * alpha, 0.0) / (gram[j, j] + lam * (1.0 - alpha))
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol:
            break
    return b


def fit(m: Moments, lam: float, alpha: float):
    """(intercept, raw-scale coefficients, scaled-feature coefficients, sample sd)."""
    sd, gram, cov = _standardised(m)
    b_std = coordinate_descent(gram, cov, lam, alpha)
    raw = b_std / sd
    intercept = m.mean[0] - raw @ m.mean[1:]
    sample_sd = np.sqrt(np.diag(m.cross)[1:] / max(m.n - 1, 1))
    return intercept, raw, raw * sample_sd, sample_sd


def _held_out(m: Moments, intercept: float, raw: np.ndarray):
    """RMSE and squared correlation of predictions on a held-out fold's moments."""
    cxx, cxy, cyy = m.cross[1:, 1:], m.cross[1:, 0], m.cross[0, 0]
    bias = m.mean[0] - intercept - raw @ m.mean[1:]
    sse = m.n * bias * bias + cyy - 2 * raw @ cxy + raw @ cxx @ raw
    rmse = math.sqrt(max(sse, 0.0) / m.n)
    vp = raw @ cxx @ raw
    r2 = (raw @ cxy) ** 2 / (vp * cyy) if vp > 0 and cyy > 0 else float("nan")
    return rmse, r2


GRID = "alpha double, lambda double, rmse double, rmse_sd double, rsquared double, resamples int, best boolean"
IMPORTANCE = "feature string, importance double, coefficient double"


def elastic_net_cv(df: DataFrame, label: str, features: list[str], key: list[str],
                   folds: int = 10, repeats: int = 3):
    """Tune (alpha, lambda) by repeated K-fold CV and refit the best on all rows.

    Returns (grid DataFrame, importance DataFrame): the grid has one row per
    (alpha, lambda) with mean and spread of held-out RMSE and mean R-squared
    and a ``best`` flag; importance is the absolute coefficient of each
    scaled feature in the refitted model.  Both are empty without a complete row.
    """
    spark = df.sparkSession
    cols = [label] + features
    rep = F.explode(F.array(*[F.lit(r) for r in range(repeats)])).alias("__repeat")
    fold = F.pmod(F.xxhash64(*key, F.col("__repeat") + F.lit(FOLD_SEED)), F.lit(folds)).alias("__fold")
    base = df.select(*key, *cols)
    for c in cols:
        base = base.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    with_rep = base.select("*", rep).select("*", fold)
    parts = moments(with_rep, cols, grouping=[F.col("__repeat"), F.col("__fold")])
    if not parts:
        return spark.createDataFrame([], GRID), spark.createDataFrame([], IMPORTANCE)
    full = merge([v for (r, _), v in parts.items() if r == 0])
    _, _, cov_full = _standardised(full)
    lam_max = float(np.max(np.abs(cov_full))) / 0.5 if len(cov_full) else 0.0
    lambdas = [lam_max * r for r in LAMBDA_RATIOS]
    grid = []
    for alpha in ALPHAS:
        for lam in lambdas:
            rmses, r2s = [], []
            for r in range(repeats):
                for k in range(folds):
                    test = parts.get((r, k))
                    train = [v for (rr, kk), v in parts.items() if rr == r and kk != k]
                    if test is None or test.n == 0 or not train:
                        continue
                    intercept, raw, _, _ = fit(merge(train), lam, alpha)
                    rmse, r2 = _held_out(test, intercept, raw)
                    rmses.append(rmse)
                    r2s.append(r2)
            grid.append((alpha, lam, float(np.mean(rmses)) if rmses else None,
                         float(np.std(rmses, ddof=1)) if len(rmses) > 1 else None,
                         float(np.nanmean(r2s)) if r2s else None, len(rmses)))
    best = min((g for g in grid if g[2] is not None), key=lambda g: g[2])
    rows = [g + (g is best,) for g in grid]
    grid_df = spark.createDataFrame(rows, GRID)
    intercept, raw, scaled, _ = fit(full, best[1], best[0])
    imp = spark.createDataFrame(
        [(f, float(abs(s)), float(s)) for f, s in zip(features, scaled)], IMPORTANCE)
    return grid_df, imp
