"""Least-squares models and correlations from distributed moment matrices.

One Spark aggregation yields the moments of the label and features; fits,
standard errors, the stepwise search over subsets and correlation matrices
are then closed-form algebra on a matrix sized by the number of columns.
Residual quantiles take a second pass over the rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxline.functions.distributions import f_upper_p, t_two_sided_p
from boxline.operators.moments import Moments, complete_rows, exact_quantiles, moments, persisted

# Relative precision below which a column counts as dependent on earlier ones.
COLLINEAR_TOL = 1e-7


def independent(m: Moments, names: list[str], tol: float = COLLINEAR_TOL) -> list[str]:
    """Columns of ``names`` not linearly dependent on the intercept and earlier kept ones.

    A column is dependent when the norm of its residual, after projecting out
    the intercept and the kept columns, is below ``tol`` times its own norm.
    """
    kept: list[int] = []
    out = []
    for name in names:
        j = m.columns.index(name)
        cjj = m.cross[j, j]
        resid = cjj
        if kept and cjj > 0:
            ckk = m.cross[np.ix_(kept, kept)]
            ckj = m.cross[kept, j]
            resid = cjj - ckj @ np.linalg.solve(ckk, ckj)
        norm2 = cjj + m.n * m.mean[j] ** 2
        if m.constant[j] or resid <= 0 or math.sqrt(resid) < tol * math.sqrt(norm2):
            continue
        kept.append(j)
        out.append(name)
    return out


def _rss(m: Moments, label: str, names: list[str]) -> float:
    y = m.columns.index(label)
    cyy = m.cross[y, y]
    if not names:
        return float(cyy)
    k = m.index(names)
    beta = np.linalg.solve(m.cross[np.ix_(k, k)], m.cross[k, y])
    return float(max(cyy - m.cross[y, k] @ beta, 0.0))


def ols_fit(m: Moments, label: str, features: list[str]) -> dict:
    """Coefficients and fit statistics of label ~ 1 + features from moments."""
    kept = independent(m, features)
    y = m.columns.index(label)
    k = m.index(kept)
    n = m.n
    cyy = m.cross[y, y]
    if kept:
        ckk = m.cross[np.ix_(k, k)]
        inv = np.linalg.inv(ckk)
        beta = inv @ m.cross[k, y]
        rss = float(max(cyy - m.cross[y, k] @ beta, 0.0))
    else:
        inv = np.zeros((0, 0))
        beta = np.zeros(0)
        rss = float(cyy)
    intercept = m.mean[y] - (m.mean[k] @ beta if kept else 0.0)
    return {"kept": kept, "beta": dict(zip(kept, beta)), "intercept": float(intercept),
            "inv": inv, "rss": rss, "n": n, "rank": 1 + len(kept), "tss": float(cyy),
            "mean_k": m.mean[k]}


def _summary_rows(fit: dict, features: list[str], rss: float) -> list[tuple]:
    n, rank = fit["n"], fit["rank"]
    df_res = n - rank
    sigma2 = rss / df_res if df_res > 0 else float("nan")
    tss = fit["tss"]
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_res if df_res > 0 else float("nan")
    if rank > 1 and df_res > 0 and rss > 0:
        f_stat = ((tss - rss) / (rank - 1)) / sigma2
        f_p = float(f_upper_p([f_stat], [rank - 1], [df_res])[0])
    else:
        f_stat, f_p = float("nan"), float("nan")
    inv = fit["inv"]
    kept = fit["kept"]
    terms = [("(Intercept)", fit["intercept"])]
    ses = {}
    if df_res > 0:
        mk = fit["mean_k"]
        var_int = sigma2 * (1.0 / n + (mk @ inv @ mk if kept else 0.0))
        ses["(Intercept)"] = math.sqrt(var_int) if var_int >= 0 else float("nan")
        for i, name in enumerate(kept):
            ses[name] = math.sqrt(sigma2 * inv[i, i])
    terms += [(name, fit["beta"].get(name)) for name in features]
    rows = []
    for name, est in terms:
        if est is None:
            rows.append((name, None, None, None, None))
            continue
        se = ses.get(name)
        t = est / se if se not in (None, 0.0) and se == se else float("nan")
        p = float(t_two_sided_p([t], [df_res])[0]) if t == t else float("nan")
        rows.append((name, float(est), se, t, p))
    stats = (int(n), int(df_res), math.sqrt(sigma2) if sigma2 == sigma2 else None, r2, adj, f_stat, f_p)
    return [r + stats for r in rows]


OLS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("n_obs", T.LongType()),
    T.StructField("df_residual", T.LongType()), T.StructField("sigma", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()), T.StructField("adj_r_squared", T.DoubleType()),
    T.StructField("f_statistic", T.DoubleType()), T.StructField("f_p_value", T.DoubleType()),
    T.StructField("resid_min", T.DoubleType()), T.StructField("resid_q1", T.DoubleType()),
    T.StructField("resid_median", T.DoubleType()), T.StructField("resid_q3", T.DoubleType()),
    T.StructField("resid_max", T.DoubleType()),
])


def _clean(v):
    """Plain Python value for a result row; NaN and infinities become NULL."""
    if v is None:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return v if math.isfinite(v) else None
    return v


def linear_regression(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Ordinary least squares of ``label`` on ``features`` with the usual summary.

    One row per term, '(Intercept)' first; dependent features get NULLs.
    Fit statistics and residual quantiles repeat on every row.
    """
    spark = df.sparkSession
    cols = [label] + features
    with persisted(complete_rows(df, cols)) as data:
        m = moments(data, cols, complete=False)
        if m.n == 0:
            return spark.createDataFrame([], OLS_SCHEMA)
        fit = ols_fit(m, label, features)
        resid = F.col(label) - F.lit(fit["intercept"])
        for name, b in fit["beta"].items():
            resid = resid - F.lit(float(b)) * F.col(name)
        residuals = data.select(resid.alias("resid"))
        rss = residuals.agg(F.sum(F.col("resid") * F.col("resid"))).collect()[0][0] or 0.0
        qs = exact_quantiles(residuals, "resid", [0.0, 0.25, 0.5, 0.75, 1.0])
    rows = [tuple(_clean(v) for v in r + tuple(qs)) for r in _summary_rows(fit, features, float(rss))]
    return spark.createDataFrame(rows, OLS_SCHEMA)


def stepwise_regression(df: DataFrame, label: str, candidates: list[str], max_steps: int = 15,
                        tie: float = 1e-7) -> DataFrame:
    """Both-direction stepwise selection of a linear model by AIC.

    AIC = n ln(RSS / n) + 2 k with k the independent coefficients.  Every
    candidate subset is scored from one moment matrix.
    """
    spark = df.sparkSession
    cols = [label] + candidates
    m = moments(df, cols)
    n = m.n
    schema = "step int, action string, feature string, rss double, aic double, n bigint"
    if n == 0:
        return spark.createDataFrame([], schema)

    def score(selected: list[str]):
        kept = independent(m, [c for c in candidates if c in selected])
        rss = _rss(m, label, kept)
        aic = n * math.log(rss / n) + 2 * (1 + len(kept)) if rss > 0 else float("-inf")
        return rss, aic

    current: list[str] = []
    rss, aic = score(current)
    rows = [(0, None, None, rss, aic, n)]
    for step in range(1, max_steps + 1):
        moves = [("-", c) for c in candidates if c in current]
        moves += [("+", c) for c in candidates if c not in current]
        best = None
        for action, c in moves:
            trial = [x for x in current if x != c] if action == "-" else current + [c]
            r, a = score(trial)
            if best is None or a < best[3] - tie * abs(best[3]):
                best = (action, c, r, a, trial)
        if best is None or not best[3] < aic - tie * abs(aic):
            break
        action, c, rss, aic, current = best
        rows.append((step, action, c, rss, aic, n))
    return spark.createDataFrame([tuple(_clean(v) for v in r) for r in rows], schema)


def added_feature_gain(df: DataFrame, label: str, basic: list[str], added: str) -> DataFrame:
    """Adjusted R-squared with and without one added feature, each on its own complete rows.

    Both fits read the few columns they need from one persisted projection.
    """
    spark = df.sparkSession

    def adj_r2(data: DataFrame, features: list[str]):
        m = moments(data, [label] + features)
        if m.n == 0:
            return 0, None
        rss = _rss(m, label, independent(m, features))
        tss = m.cross[0, 0]
        k = len(features)
        if tss <= 0 or m.n - k - 1 <= 0:
            return m.n, None
        r2 = 1.0 - rss / tss
        return m.n, 1.0 - (1.0 - r2) * (m.n - 1) / (m.n - k - 1)

    with persisted(df.select(label, *basic, added)) as data:
        n0, a0 = adj_r2(data, basic)
        n1, a1 = adj_r2(data, basic + [added])
    gain = a1 - a0 if a0 is not None and a1 is not None else None
    return spark.createDataFrame(
        [tuple(_clean(v) for v in (n0, n1, a0, a1, gain))],
        "n_without bigint, n_with bigint, adj_r2_without double, adj_r2_with double, gain double")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlations of every ordered pair of ``columns``, in long form.

    Only rows complete in all columns are used; a constant column, or fewer
    than two rows, gives NULL.
    """
    spark = df.sparkSession
    m = moments(df, columns)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            corr = None
            if m.n >= 2 and not m.constant[i] and not m.constant[j] \
                    and m.cross[i, i] > 0 and m.cross[j, j] > 0:
                corr = 1.0 if i == j else float(
                    m.cross[i, j] / math.sqrt(m.cross[i, i] * m.cross[j, j]))
                corr = max(-1.0, min(1.0, corr))
            rows.append((a, b, corr, int(m.n)))
    return spark.createDataFrame(rows, "feature_x string, feature_y string, corr double, n bigint")


def pearson(x, y):
    """Pearson correlation as an aggregate expression, NULL for constant columns.

    Built from population covariance and variances with a guarded division,
    so a zero variance gives NULL instead of an error.
    """
    x, y = F.col(x), F.col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    varying = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    denom = F.sqrt(F.var_pop(xs) * F.var_pop(ys))
    corr = F.try_divide(F.covar_pop(xs, ys), F.when(denom > 0, denom))
    return F.when((F.count(xs) >= 2) & varying, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), corr)))


def success_correlations(table: DataFrame, features: list[str], target: str) -> DataFrame:
    """Correlation of each feature with ``target``, and the rows both are present in."""
    aggs = []
    for i, f in enumerate(features):
        both = F.col(f).isNotNull() & F.col(target).isNotNull()
        aggs += [pearson(f, target).alias(f"c{i}"), F.count_if(both).alias(f"n{i}")]
    row = table.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"c{i}").alias("corr"), F.col(f"n{i}").alias("n"))
        for i, f in enumerate(features)])))


def _correlation_sql() -> dict[str, str]:
    from boxline.names import CORR_COLUMNS, SUCCESS_FEATURES
    from boxline.operators.game_features import GAME_STATS_WITH
    from boxline.operators.seasons import SEASON_MODEL_TABLE_SQL
    complete = " AND ".join(f"{c} IS NOT NULL" for c in CORR_COLUMNS)
    values = ", ".join(f"('{c}', CAST({c} AS DOUBLE))" for c in CORR_COLUMNS)
    matrix = GAME_STATS_WITH + f""",
complete_rows AS (SELECT row_number() OVER () AS rid, * FROM game_stats WHERE {complete}),
long_rows AS (
  SELECT rid, v.feature, v.value
  FROM complete_rows, LATERAL (VALUES {values}) AS v(feature, value)
),
pairs AS (
  SELECT a.feature AS feature_x, b.feature AS feature_y, corr(a.value, b.value) AS r,
    var_pop(a.value) AS vx, var_pop(b.value) AS vy, count(*) AS n
  FROM long_rows a JOIN long_rows b ON a.rid = b.rid
  GROUP BY a.feature, b.feature
)
SELECT feature_x, feature_y,
  CASE WHEN n < 2 OR vx <= 0 OR vy <= 0 THEN NULL WHEN feature_x = feature_y THEN 1.0
       ELSE greatest(-1.0, least(1.0, r)) END AS corr,
  CAST((SELECT count(*) FROM complete_rows) AS BIGINT) AS n
FROM pairs"""
    arms = []
    for f in SUCCESS_FEATURES:
        arms.append(f"""SELECT '{f}' AS feature,
  CASE WHEN count(*) FILTER (WHERE {f} IS NOT NULL AND tot_success IS NOT NULL) >= 2
        AND var_pop({f}) FILTER (WHERE tot_success IS NOT NULL) > 0
        AND var_pop(tot_success) FILTER (WHERE {f} IS NOT NULL) > 0
       THEN corr({f}, tot_success) END AS corr,
  CAST(count(*) FILTER (WHERE {f} IS NOT NULL AND tot_success IS NOT NULL) AS BIGINT) AS n
FROM smt""")
    success = ("WITH smt AS (\n" + SEASON_MODEL_TABLE_SQL + "\n)\n" + "\nUNION ALL\n".join(arms))
    return {"matrix": matrix, "success": success}


_CORR_SQL = _correlation_sql()

# Reference SQL (DuckDB dialect) for correlation_matrix and success_correlations.
CORRELATION_MATRIX_SQL = _CORR_SQL["matrix"]
SUCCESS_CORRELATIONS_SQL = _CORR_SQL["success"]
