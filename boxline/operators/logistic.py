"""Whole-table logistic regression, and scoring with it.

The fit is Newton's method.  Each step is one distributed pass: tasks
multiply out the gradient, the information matrix and the deviance of their
rows with NumPy, and Spark adds the partial sums up element by element, so
only sums sized by the term count reach the driver.  A moment-matrix pass
first drops features that are linear combinations of earlier ones and gives
the coordinates in which the others are uncorrelated.  The rows are persisted
for the few passes a fit takes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxline.functions.distributions import normal_two_sided_p
from boxline.functions.glm import MAX_STEPS, deviance, residuals_and_weights, settled
from boxline.functions.shipping import ship_package
from boxline.operators.linear import _clean, independent
from boxline.operators.moments import Moments, complete_rows, moments, persisted

LOGIT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("z_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("n_obs", T.LongType()),
    T.StructField("null_deviance", T.DoubleType()), T.StructField("residual_deviance", T.DoubleType()),
    T.StructField("df_null", T.LongType()), T.StructField("df_residual", T.LongType()),
    T.StructField("aic", T.DoubleType()),
])


@dataclass
class Fit:
    """Coefficients (intercept first) with their covariance, the deviance, and whether a finite maximum exists."""

    beta: np.ndarray
    covariance: np.ndarray
    deviance: float
    exists: bool


def _pass(data: DataFrame, label: str, names: list[str], centre: np.ndarray, axes: np.ndarray,
          coef: np.ndarray, step: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
    """Deviance, gradient and information at ``coef``, and how far ``step`` moves any log-odds."""
    ship_package()
    p = len(coef)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, farthest = np.zeros(1 + p + p * p), 0.0
        for frame in frames:
            y = frame[label].to_numpy(float)
            z = np.column_stack([np.ones(len(y)), (frame[names].to_numpy(float) - centre) @ axes])
            residual, weight = residuals_and_weights(z @ coef, y)
            sums += np.concatenate([[deviance(z @ coef, y)], residual @ z, ((z * weight[:, None]).T @ z).ravel()])
            farthest = max(farthest, float(np.abs(z @ step).max(initial=0.0)))
        yield pd.DataFrame({"sums": [np.append(sums, farthest)]})

    rows = (data.select(label, *names).mapInPandas(partial, "sums array<double>")
            .select(F.posexplode("sums").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total"), F.max("x").alias("most")).collect())
    total = np.zeros(1 + p + p * p)
    farthest = 0.0
    for row in rows:
        if row["i"] < len(total):
            total[row["i"]] = row["total"]
        else:
            farthest = row["most"]
    return total[0], total[1:1 + p], total[1 + p:].reshape(p, p), farthest


def _fit(data: DataFrame, label: str, names: list[str], m: Moments) -> Fit:
    """Newton's method with step halving, in coordinates in which the features are uncorrelated."""
    at = m.index(names)
    scale = np.sqrt(np.diag(m.cross)[at] / m.n)
    correlation = m.cross[np.ix_(at, at)] / m.n / np.outer(scale, scale)
    axes = np.linalg.inv(np.linalg.cholesky(correlation)).T / scale[:, None] if names else np.zeros((0, 0))
    centre = m.mean[at]
    p = 1 + len(names)
    coef, step = np.zeros(p), np.zeros(p)
    dev, gradient, information, _ = _pass(data, label, names, centre, axes, coef, step)
    exists = False
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(information + 1e-15 * m.n * np.eye(p), gradient)
        gain = float(gradient @ step)
        size = 1.0
        reached, *sums, moved = _pass(data, label, names, centre, axes, coef + step, step)
        while reached > dev * (1.0 + 1e-12) + 1e-12 and size > 1e-9:
            size /= 2.0
            reached, *sums, _ = _pass(data, label, names, centre, axes, coef + size * step, step)
        coef, dev, (gradient, information) = coef + size * step, reached, sums
        exists, endless = settled(moved, gain)
        if exists or endless:
            break
    back = np.zeros((p, p))
    back[0, 0], back[0, 1:], back[1:, 1:] = 1.0, -centre @ axes, axes
    covariance = back @ np.linalg.inv(information) @ back.T if exists else np.full((p, p), np.nan)
    return Fit(back @ coef, covariance, 0.0 if not exists and dev < 1e-8 else dev, bool(exists))


def logistic_regression(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Binomial logistic regression with intercept and the usual summary table.

    Features dependent on earlier terms (found from the moment matrix) are
    left out of the fit and get NULL values.  Estimates are NULL only when no
    finite maximum-likelihood estimate exists; the deviance is then its infimum.
    """
    spark = df.sparkSession
    cols = [label] + features
    with persisted(complete_rows(df, cols)) as data:
        m = moments(data, cols, complete=False)
        n = m.n
        if n == 0:
            return spark.createDataFrame([], LOGIT_SCHEMA)
        kept = independent(m, features)
        fit = _fit(data, label, kept, m)
    ybar = m.mean[0]
    null_dev = 0.0
    if 0 < ybar < 1:
        null_dev = -2.0 * n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar))
    rank = 1 + len(kept)
    stats = (int(n), null_dev, fit.deviance, int(n - 1), int(n - rank), fit.deviance + 2.0 * rank)
    position = {name: i for i, name in enumerate(["(Intercept)", *kept])}
    rows = []
    for term in ["(Intercept)"] + features:
        i = position.get(term)
        if i is None or not fit.exists:
            rows.append((term, None, None, None, None) + stats)
            continue
        estimate, error = float(fit.beta[i]), math.sqrt(fit.covariance[i, i])
        rows.append((term, estimate, error, estimate / error, float(normal_two_sided_p([estimate / error])[0])) + stats)
    return spark.createDataFrame([tuple(_clean(v) for v in r) for r in rows], LOGIT_SCHEMA)


def score_rows(table: DataFrame, coefficients: DataFrame, keep: list[str]) -> DataFrame:
    """Log-odds and probability of each row under fitted coefficients.

    The coefficient table has one row per model term, so it is collected and
    turned into a column expression; the scoring itself is a narrow
    projection with no join.
    """
    terms = {r["term"]: r["estimate"] for r in coefficients.select("term", "estimate").collect()}
    intercept = terms.get("(Intercept)")
    if intercept is None:
        link = F.lit(None).cast("double")
    else:
        link = F.lit(float(intercept))
        for term, est in terms.items():
            if term != "(Intercept)" and est is not None:
                link = link + F.lit(float(est)) * F.col(term).cast("double")
    return table.select(*keep, link.alias("link"),
                        (1.0 / (1.0 + F.exp(-link))).alias("probability"))
