"""Implausible team-games: distance from the core of all rows under a robust covariance.

The core is the half of the rows whose covariance matrix has the smallest determinant.  Concentration steps find it: the rows
nearest under one core's mean and covariance are a core with a smaller determinant, until nothing changes.  Many random
starts are concentrated on a bounded sample; the best then goes on over all rows, with one matrix per step on the driver.
Because wild rows never enter the core, they can't hide each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.operators.moments import exact_quantiles, moments

# Median and 99.9 % point of the squared distance of normal rows in 13 dimensions.
MEDIAN_DISTANCE = 12.34
OUTLYING_DISTANCE = 34.53

SAMPLE_ROWS = 60_000
FIRST_ROWS = 1_500
STARTS = 500
FINALISTS = 4
MAX_STEPS = 200
# Rows lie in a plane if some combination of the features, each with variance 1, has no more variance than this.
FLAT = 1e-12

Core = tuple[float, np.ndarray, np.ndarray]  # determinant, mean, covariance


def core_size(n: int, features: int) -> int:
    return (n + features + 1) // 2


def squared_distances(x: np.ndarray, core: Core) -> np.ndarray:
    away = x - core[1]
    return np.einsum("ij,ij->i", away @ np.linalg.pinv(core[2], hermitian=True), away)


def core_of(x: np.ndarray) -> Core:
    covariance = np.cov(x, rowvar=False)
    return float(np.linalg.det(covariance)), x.mean(axis=0), covariance


def flat(core: Core) -> bool:
    """Whether the core's determinant is 0 but for rounding."""
    spread = np.sqrt(np.maximum(np.diag(core[2]), 0.0))
    return not spread.all() or np.linalg.eigvalsh(core[2] / np.outer(spread, spread))[0] < FLAT


def concentrated(x: np.ndarray, core: Core, steps: int) -> Core:
    """At most ``steps`` concentration steps over the rows of ``x``, fewer if the determinant settles."""
    size = core_size(*x.shape)
    for step in range(steps):
        following = core_of(x[np.argpartition(squared_distances(x, core), size - 1)[:size]])
        if step and following[0] >= core[0]:
            break
        core = following
    return core


def best_start(x: np.ndarray, seed: int = 0) -> Core:
    """The core with the least determinant that random starts lead to within a sample."""
    rng = np.random.default_rng(seed)
    first = x[rng.permutation(len(x))[:FIRST_ROWS]]
    starts = [concentrated(first, core_of(first[rng.choice(len(first), x.shape[1] + 1, replace=False)]), 3) for _ in range(STARTS)]
    ready = sorted((concentrated(first, core, MAX_STEPS) for core in sorted(starts, key=lambda c: c[0])[:5 * FINALISTS]), key=lambda c: c[0])
    return min((concentrated(x, core, MAX_STEPS) for core in ready[:FINALISTS]), key=lambda c: c[0])


def front(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Those of ``n`` rows that may be among the first ``SAMPLE_ROWS`` by the hash of their keys: a tenth more than these."""
    return rows.where(F.xxhash64(*keys) <= min(2**63 - 1, int(2**64 * 1.1 * SAMPLE_ROWS / n) - 2**63))


def sampled(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``SAMPLE_ROWS`` of ``n`` rows by the hash of their keys.

    To find them every task sends as many rows as are wanted in all, so the others are left out before.
    """
    return front(rows, keys, n).orderBy(F.xxhash64(*keys), *keys).limit(SAMPLE_ROWS)


def box_score_outliers(totals: DataFrame, features: list[str]) -> DataFrame:
    """(GAME_ID, TEAM, core, distance, outlier) for every team-game complete in ``features``.

    ``distance`` is the squared Mahalanobis distance from the core, scaled so that its median is that of normal rows.  All
    three are null if half of the rows lie in a plane, where no distance is defined.
    """
    ship_package()
    keys = ["GAME_ID", "TEAM"]
    complete = totals.dropna(subset=features).select(*keys, *[F.col(c).cast("double").alias(c) for c in features]).checkpoint()
    whole = moments(complete, features, complete=False)
    n, unknown = whole.n, complete.select(*keys, F.lit(None).cast("boolean").alias("core"), F.lit(None).cast("double").alias("distance"),
                                          F.lit(None).cast("boolean").alias("outlier"))
    if n <= len(features) + 1 or whole.constant.any():
        return unknown
    scale = np.sqrt(np.diag(whole.covariance()))
    core = best_start((sampled(complete, keys, n).select(*features).toPandas().to_numpy(float) - whole.mean) / scale)

    def measured(core: Core) -> DataFrame:
        @F.pandas_udf("double")
        def distance(*columns: pd.Series) -> pd.Series:
            return pd.Series(squared_distances((np.column_stack(columns) - whole.mean) / scale, core))

        return complete.withColumn("distance", distance(*features)).checkpoint()

    size = core_size(n, len(features))
    for _ in range(MAX_STEPS):
        if flat(core):
            return unknown
        rows = measured(core)
        # Halfway between the last distance inside and the first outside.
        edge = exact_quantiles(rows, "distance", [(size - 0.5) / (n - 1)])[0] if size < n else float("inf")
        inside = rows.where(F.col("distance") < edge)
        missing = size - inside.count()
        if missing:  # equally distant rows on the edge are taken in the order of their keys
            inside = inside.union(rows.where(F.col("distance") == edge).orderBy(*keys).limit(missing))
        found = moments(inside, features, complete=False)
        covariance = found.covariance() / np.outer(scale, scale)
        following = float(np.linalg.det(covariance)), (found.mean - whole.mean) / scale, covariance
        settled = abs(following[0] - core[0]) <= 1e-10 * core[0]
        core = following
        if settled:
            break
    factor = MEDIAN_DISTANCE / exact_quantiles(rows, "distance", [0.5])[0]
    members = inside.select(*[F.col(k).alias(f"core_{k}") for k in keys])
    same = (F.col("GAME_ID") == F.col("core_GAME_ID")) & (F.col("TEAM") == F.col("core_TEAM"))
    scaled = F.col("distance") * factor
    return rows.join(members, same, "left").select(*keys, F.col("core_GAME_ID").isNotNull().alias("core"), scaled.alias("distance"),
                                                   (scaled > OUTLYING_DISTANCE).alias("outlier"))
