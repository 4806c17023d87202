"""Tail probabilities of the t, F and normal distributions, vectorised in NumPy.

Spark SQL has no t or F distribution.  These helpers run on aggregated
rows only (one per group or one per model term), inside Arrow-batched
pandas UDFs or on fitted-model summaries, never per input row.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-16
_TINY = 1e-300


def _betacf(a, b, x, iterations: int = 500):
    """Continued fraction for the incomplete beta (modified Lentz), vectorised."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros(x.shape, dtype=bool)
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done |= np.abs(delta - 1.0) < 3e-16
        if done.all():
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b) for arrays of equal shape."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    a, b, x = a.copy(), b.copy(), x.copy()
    out = np.full(x.shape, np.nan)
    valid = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[valid & (x == 0)] = 0.0
    out[valid & (x == 1)] = 1.0
    inner = valid & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        lg = np.vectorize(math.lgamma)
        log_front = lg(ai + bi) - lg(ai) - lg(bi) + ai * np.log(xi) + bi * np.log1p(-xi)
        front = np.exp(log_front)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(xi.shape)
        if direct.any():
            res[direct] = front[direct] * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = res
    return out


def t_two_sided_p(t, df):
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, float)
    df = np.asarray(df, float)
    x = df / (df + t * t)
    p = betainc(df / 2.0, np.full_like(x, 0.5), x)
    return np.where(np.isinf(t), 0.0, p)


def f_upper_p(f, d1, d2):
    """Upper-tail probability P(F > f) of the F distribution."""
    f = np.asarray(f, float)
    d1 = np.asarray(d1, float)
    d2 = np.asarray(d2, float)
    x = d2 / (d2 + d1 * f)
    return betainc(d2 / 2.0, d1 / 2.0, x)


def normal_two_sided_p(z):
    """Two-sided p-value of a standard normal statistic."""
    z = np.asarray(z, float)
    erfc = np.vectorize(math.erfc, otypes=[float])
    return erfc(np.abs(z) / math.sqrt(2.0))


def welch_test(mean1, var1, n1, mean2, var2, n2):
    """Welch's two-sample t-test: (t, df, two-sided p), NaN where undefined.

    Undefined when either sample has fewer than two values or both
    variances are zero.
    """
    mean1, var1, n1, mean2, var2, n2 = (np.asarray(v, float) for v in (mean1, var1, n1, mean2, var2, n2))
    with np.errstate(divide="ignore", invalid="ignore"):
        a = var1 / n1
        b = var2 / n2
        se2 = a + b
        t = (mean1 - mean2) / np.sqrt(se2)
        df = se2 * se2 / (a * a / (n1 - 1.0) + b * b / (n2 - 1.0))
        ok = (n1 >= 2) & (n2 >= 2) & (se2 > 0) & np.isfinite(t) & np.isfinite(df)
        p = np.full(t.shape, np.nan)
        if ok.any():
            p[ok] = t_two_sided_p(t[ok], df[ok])
    return np.where(ok, t, np.nan), np.where(ok, df, np.nan), p
