"""Moment matrices and exact quantiles computed by Spark aggregations.

A least-squares fit, a correlation matrix and every subset regression of
a stepwise search follow from the row count, the means and the centred
cross-products of the columns involved.  Executors compute those sums; only
a matrix sized by the number of columns reaches the driver.  Sums are taken
about the column means (a first, cheap pass) so that large offsets do not
cost precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Moments:
    """Row count, means and centred cross-product matrix of named columns."""

    columns: list[str]
    n: int
    mean: np.ndarray
    cross: np.ndarray
    constant: np.ndarray

    def index(self, names: list[str]) -> list[int]:
        return [self.columns.index(c) for c in names]

    def covariance(self) -> np.ndarray:
        return self.cross / (self.n - 1)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted (memory, then disk) for the duration of a block.

    Spark keeps one cache entry per plan: persisting a plan that is already
    cached adds nothing, and unpersisting it would drop the caller's entry.
    A DataFrame whose plan is already cached is therefore used as it is and
    left cached; otherwise it is persisted here and released on exit.  Lost
    cached blocks are recomputed from lineage.
    """
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL in any of ``columns``, projected to them."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond).select(*[F.col(c).cast("double").alias(c) for c in columns])


def moments(df: DataFrame, columns: list[str], complete: bool = True,
            grouping: list[Column] | None = None):
    """Moments of ``columns`` over the rows of ``df`` complete in all of them.

    With ``grouping``, one :class:`Moments` per group is returned as a dict
    keyed by the tuple of group values (the number of groups must be small,
    such as cross-validation folds).
    """
    data = complete_rows(df, columns) if complete else df.select(*columns)
    if grouping:
        data = df.select(*grouping, *[F.col(c).cast("double").alias(c) for c in columns])
        if complete:
            cond = F.lit(True)
            for c in columns:
                cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
            data = data.where(cond)
    with persisted(data) as data:
        p = len(columns)
        group_names = [g for g in data.columns[:len(grouping)]] if grouping else []
        first = (data.groupBy(*group_names) if group_names else data.groupBy()).agg(
            F.count(F.lit(1)).alias("__n"), *[F.avg(c).alias(f"__m{i}") for i, c in enumerate(columns)],
            *[(F.min(c) == F.max(c)).alias(f"__k{i}") for i, c in enumerate(columns)])
        first_rows = first.collect()
        results = {}
        shift_rows = []
        for row in first_rows:
            key = tuple(row[g] for g in group_names)
            n = int(row["__n"])
            mean = np.array([row[f"__m{i}"] if row[f"__m{i}"] is not None else 0.0 for i in range(p)])
            constant = np.array([bool(row[f"__k{i}"]) if row[f"__k{i}"] is not None else True
                                 for i in range(p)])
            results[key] = (n, mean, constant)
            shift_rows.append((key, mean))
        if not group_names:
            n, mean, constant = results.get((), (0, np.zeros(p), np.ones(p, dtype=bool)))
            if n == 0:
                return Moments(columns, 0, np.full(p, np.nan), np.zeros((p, p)), constant)
            sums = _centred_sums(data, columns, [], {(): mean})
            s, cross = sums.get((), (np.zeros(p), np.zeros((p, p))))
            return _assemble(columns, n, mean, s, cross, constant)
        # Second pass: every group centred on its own mean, in the same job.
        sums = _centred_sums(data, columns, group_names, dict(shift_rows))
        out = {}
        for key, (s, cross) in sums.items():
            n, mean, constant = results[key]
            out[key] = _assemble(columns, n, mean, s, cross, constant)
        return out


def _centred_sums(data: DataFrame, columns: list[str], group_names: list[str],
                  shifts: dict[tuple, np.ndarray]) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Per group: column sums and cross-product matrix of the shifted columns.

    Each task multiplies its rows out with NumPy (one Arrow batch at a time)
    and emits one partial row per group it saw; the partials are added up
    element by element with a partially aggregated ``groupBy``.  Only
    ``groups x (p + p*p)`` sums reach the driver.  Written as one SQL
    aggregate instead, the p*p sums compile to code too large for
    whole-stage generation and cost seconds to plan and run.
    """
    import pandas as pd

    p = len(columns)
    key_fields = [f for f in data.schema.fields if f.name in group_names]
    schema = T.StructType(key_fields + [T.StructField("__v", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if group_names:
                parts = pdf.groupby(group_names, dropna=False, sort=False)
                items = ((k if isinstance(k, tuple) else (k,), g) for k, g in parts)
            else:
                items = [((), pdf)]
            for key, g in items:
                key = tuple(v.item() if hasattr(v, "item") else v for v in key)
                x = g[columns].to_numpy(dtype=float) - shifts[key]
                v = np.concatenate([x.sum(axis=0), (x.T @ x).ravel()])
                acc[key] = acc[key] + v if key in acc else v
        rows = [list(k) + [v.tolist()] for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=group_names + ["__v"])

    flat = (data.select(*group_names, *columns).mapInPandas(partial, schema)
            .select(*group_names, F.posexplode("__v").alias("__i", "__x"))
            .groupBy(*group_names, "__i").agg(F.sum("__x").alias("__x")))
    vectors: dict[tuple, np.ndarray] = {}
    for row in flat.collect():
        key = tuple(row[g] for g in group_names)
        vec = vectors.setdefault(key, np.zeros(p + p * p))
        vec[row["__i"]] = row["__x"]
    return {k: (v[:p], v[p:].reshape(p, p)) for k, v in vectors.items()}


def _assemble(columns, n, mean, s, cross, constant) -> Moments:
    cross = (cross + cross.T) / 2.0
    # Correct for the small error of the shift (exact when the shift is the mean).
    cross -= np.outer(s, s) / n
    cross[constant, :] = 0.0
    cross[:, constant] = 0.0
    return Moments(columns, n, mean + s / n, cross, constant)


def exact_quantiles(df: DataFrame, column: str, probs: list[float], splits: int = 100) -> list[float | None]:
    """Exact quantiles with linear interpolation between order statistics.

    Each pass cuts the values into ranges at their approximate percentiles and
    counts every range.  A wanted order statistic is known once its range holds
    a single value, however often; other ranges that hold one are cut again.
    Every cut value gets a range of its own, so ties are found in one pass.
    Only counts and range ends reach the driver.
    """
    x = F.col(column).cast("double")
    with persisted(df.where(x.isNotNull() & ~F.isnan(x)).select(x.alias("__x"))) as data:
        shares = [i / splits for i in range(splits + 1)]
        edges, wanted, values = [-np.inf, 0.0, np.inf], None, {}
        while wanted is None or len(values) < len(wanted):
            ranges = (Bucketizer(splits=edges, inputCol="__x", outputCol="__range").transform(data).groupBy("__range")
                      .agg(F.count("*").alias("rows"), F.min("__x").alias("low"), F.max("__x").alias("high"),
                           F.percentile_approx("__x", shares).alias("cuts")).orderBy("__range").collect())
            ends = np.cumsum([r["rows"] for r in ranges])
            if not len(ends):
                return [None for _ in probs]
            places = [(int(ends[-1]) - 1) * p for p in probs]
            wanted = {int(f(h)) for h in places for f in (np.floor, np.ceil)}
            finer = {-np.inf, np.inf}
            for rank in wanted - values.keys():
                found = ranges[int(np.searchsorted(ends, rank, side="right"))]
                if found["low"] == found["high"]:
                    values[rank] = found["low"]
                else:
                    cuts = [found["low"], *found["cuts"], found["high"]]
                    finer.update(cuts, np.nextafter(cuts, np.inf).tolist())
            edges = sorted(finer)
    return [values[int(h)] + (h - int(h)) * (values[int(np.ceil(h))] - values[int(h)]) if h % 1 else values[int(h)] for h in places]
