"""Batched logistic-regression fitting in NumPy, for use inside Spark tasks.

A team-season holds one row per game, so its model fits are small; the
per-group operators hand each group to these helpers through
``applyInPandas`` and fit all candidate models of a selection step at once
as a stack of design matrices.

Fits are Newton's method with step halving on an orthonormal basis of the
design.  Near a finite maximum the steps shrink to nothing.  Without one
(some combination of the features separates the labels) they keep moving the
log-odds by about one while the deviance closes in on its infimum, which is
how :func:`settled` tells the two apart, whatever the size of the log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A step that moves no log-odds further than this has reached the maximum.
ARRIVED = 1e-7
# Deviance still to be gained below which it counts as having reached its infimum.
GAINED = 1e-10
# Log-odds that a step still moves when there is no maximum to arrive at.
RUNNING = 0.3
MAX_STEPS = 200


def deviance(eta: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Binomial deviance for log-odds ``eta`` (..., n) and 0/1 labels y (n,)."""
    wrong = np.maximum(np.where(y > 0.5, -eta, eta), 0.0)
    return 2.0 * (wrong + np.log1p(np.exp(-np.abs(eta)))).sum(axis=-1)


def residuals_and_weights(eta: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """y minus the fitted probability, and the variance of y; exact for any log-odds."""
    away = np.exp(-np.abs(eta))
    small = away / (1.0 + away)
    wrong = np.where((y > 0.5) == (eta >= 0.0), small, 1.0 - small)
    return np.where(y > 0.5, wrong, -wrong), small * (1.0 - small)


def settled(moved: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a fit has arrived at its maximum, and whether it has none.

    ``moved`` is the largest change of any log-odds by the full Newton step
    and ``gain`` the product of step and gradient, about the deviance left.
    """
    return moved < ARRIVED, (gain < GAINED) & (moved > RUNNING)


def fit_logistic(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximum-likelihood logistic fits for a stack of designs of full rank.

    ``X`` has shape (m, n, p) and includes the intercept column; ``y`` has
    shape (n,).  Returns (beta (m, p), deviance (m,), exists (m,)).  When no
    finite maximum exists the deviance is its infimum and ``beta`` the last
    step towards it.
    """
    basis, triangle = np.linalg.qr(np.asarray(X, float))
    m, n, p = X.shape
    coef, eta, exists = np.zeros((m, p)), np.zeros((m, n)), np.zeros(m, dtype=bool)
    dev = deviance(eta, y)
    active = np.arange(m)
    for _ in range(MAX_STEPS):
        if not active.size:
            break
        q = basis[active]
        residual, weight = residuals_and_weights(eta[active], y)
        gradient = (residual[:, None, :] @ q)[:, 0]
        information = (q * weight[:, :, None]).transpose(0, 2, 1) @ q
        step = np.linalg.solve(information + 1e-15 * np.eye(p), gradient[:, :, None])[:, :, 0]
        move = (q @ step[:, :, None])[:, :, 0]
        arrived, endless = settled(np.abs(move).max(axis=1), (gradient * step).sum(axis=1))
        size = np.ones(len(active))
        reached = deviance(eta[active] + move, y)
        while (worse := (reached > dev[active] * (1.0 + 1e-12) + 1e-12) & (size > 1e-9)).any():
            size[worse] /= 2.0
            reached = deviance(eta[active] + size[:, None] * move, y)
        coef[active] += size[:, None] * step
        eta[active] += size[:, None] * move
        dev[active] = reached
        exists[active[arrived]] = True
        active = active[~(arrived | endless)]
    beta = np.linalg.solve(triangle, coef[:, :, None])[:, :, 0]
    return beta, np.where(~exists & (dev < 1e-8), 0.0, dev), exists


def fit_subsets(X: np.ndarray, y: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic fits of the same model to several subsets of the rows at once.

    ``used`` (m, n) marks the rows of each subset.  Returns the log-odds of all rows under each fit (m, n), those left
    out included, and whether a finite maximum exists (m,).  Each fit is that of :func:`fit_full` on its rows: columns
    dependent on earlier ones are left out, which here leaves a column of zeros in the basis.
    """
    (m, n), p = used.shape, X.shape[1]
    rows = used.astype(float)
    basis = np.zeros((m, p + 1, n))
    basis[:, 0] = 1.0 / np.sqrt(rows.sum(axis=1, keepdims=True))
    for j in range(p):
        earlier = basis[:, :j + 1]
        own = np.repeat(X[None, :, j], m, axis=0)
        norm = np.linalg.norm(own * rows, axis=1)
        for _ in range(2):
            own -= ((earlier @ (own * rows)[:, :, None]).transpose(0, 2, 1) @ earlier)[:, 0]
        left = np.linalg.norm(own * rows, axis=1)
        adds = (norm > 0) & (left > 1e-7 * norm)
        basis[adds, j + 1] = own[adds] / left[adds, None]

    def misfit(eta: np.ndarray, rows: np.ndarray) -> np.ndarray:
        wrong = np.maximum(np.where(y > 0.5, -eta, eta), 0.0)
        return 2.0 * ((wrong + np.log1p(np.exp(-np.abs(eta)))) * rows).sum(axis=-1)

    eta, exists = np.zeros((m, n)), np.zeros(m, dtype=bool)
    dev = misfit(eta, rows)
    active = np.arange(m)
    for _ in range(MAX_STEPS):
        if not active.size:
            break
        q, part = basis[active], rows[active]
        residual, weight = residuals_and_weights(eta[active], y)
        gradient = q @ (residual * part)[:, :, None]
        information = (q * (weight * part)[:, None, :]) @ q.transpose(0, 2, 1)
        step = np.linalg.solve(information + 1e-15 * np.eye(p + 1), gradient)
        move = (step.transpose(0, 2, 1) @ q)[:, 0]
        arrived, endless = settled(np.abs(move * part).max(axis=1), (gradient * step).sum(axis=(1, 2)))
        size = np.ones(len(active))
        reached = misfit(eta[active] + move, part)
        while (worse := (reached > dev[active] * (1.0 + 1e-12) + 1e-12) & (size > 1e-9)).any():
            size[worse] /= 2.0
            reached = misfit(eta[active] + size[:, None] * move, part)
        eta[active] += size[:, None] * move
        dev[active] = reached
        exists[active[arrived]] = True
        active = active[~(arrived | endless)]
    return eta, exists


def adds_rank(design: np.ndarray, candidates: np.ndarray, tol: float = 1e-7) -> np.ndarray:
    """Which candidate columns are not linear combinations of ``design``'s columns.

    Scale-free: a candidate's residual after projection onto the design must
    exceed ``tol`` times its own norm.
    """
    q, _ = np.linalg.qr(design)
    resid = candidates - q @ (q.T @ candidates)
    norms = np.linalg.norm(candidates, axis=0)
    return np.linalg.norm(resid, axis=0) > tol * np.where(norms > 0, norms, 1.0) * (norms > 0)


def independent_columns(X: np.ndarray, tol: float = 1e-7) -> list[int]:
    """Indices of the columns of X (after an implicit intercept) kept left to right.

    The same test as :func:`adds_rank`, applied column by column against an
    orthonormal basis of the kept columns that grows by one vector per kept
    column (Gram-Schmidt, orthogonalised twice), instead of a new QR
    factorisation per candidate.
    """
    n, p = X.shape
    if n == 0:
        return []
    basis = np.empty((n, p + 1))
    basis[:, 0] = 1.0 / np.sqrt(n)
    size = 1
    kept = []
    for j in range(p):
        col = X[:, j]
        norm = np.linalg.norm(col)
        if norm == 0:
            continue
        q = basis[:, :size]
        resid = col - q @ (q.T @ col)
        resid -= q @ (q.T @ resid)
        rnorm = np.linalg.norm(resid)
        if rnorm > tol * norm:
            kept.append(j)
            basis[:, size] = resid / rnorm
            size += 1
    return kept


def forward_select(X: np.ndarray, y: np.ndarray, max_steps: int = 5, tie: float = 1e-7):
    """Greedy forward selection by AIC = deviance + 2 rank.

    Returns a list of (step, feature index or None, deviance, aic), starting
    with the intercept-only model.  At each step the candidate with the lowest
    AIC is added if it lowers the current AIC by more than ``tie``; AIC values
    within ``tie`` count as equal and the earlier candidate wins; candidates
    that add no rank are skipped.
    """
    _, dev0, _ = fit_logistic(np.ones((1, len(y), 1)), y)
    rows = [(0, None, float(dev0[0]), float(dev0[0]) + 2.0)]
    for step, (_, column, dev) in enumerate(selection_steps(X, y, np.arange(len(y))[None], max_steps, tie), 1):
        rows.append((step, int(column[0]), float(dev[0]), float(dev[0]) + 2.0 * (step + 1)))
    return rows


def sequential_deviance(X: np.ndarray, y: np.ndarray):
    """Deviance after entering each column in order: [dev0, dev1, ..., devp]."""
    n, p = X.shape
    design = np.ones((n, 1))
    _, d, _ = fit_logistic(design[None], y)
    devs = [float(d[0])]
    for j in range(p):
        col = X[:, j:j + 1]
        if adds_rank(design, col)[0]:
            design = np.hstack([design, col])
            _, d, _ = fit_logistic(design[None], y)
            devs.append(float(d[0]))
        else:
            devs.append(devs[-1])
    return devs


def fit_full(X: np.ndarray, y: np.ndarray) -> tuple[list[int], np.ndarray, bool]:
    """One fit on all independent columns: (kept indices, beta, whether a finite maximum exists)."""
    kept = independent_columns(X)
    design = np.hstack([np.ones((X.shape[0], 1)), X[:, kept]])
    beta, _, exists = fit_logistic(design[None], y)
    return kept, beta[0], bool(exists[0])


def probabilities(X: np.ndarray, kept: list[int], beta: np.ndarray) -> np.ndarray:
    """Fitted probabilities of a model fitted by :func:`fit_full`."""
    eta = beta[0] + X[:, kept] @ beta[1:]
    return np.exp(-np.logaddexp(0.0, -eta))


def least_deviance(p: np.ndarray) -> np.ndarray:
    """The least deviance of any model whose columns are orthogonal to y - p, for labels y; 0 where p isn't within (0, 1).

    This is the dual of the maximum-likelihood problem: twice the entropy of such a p never exceeds the deviance.
    """
    inside = ((p > 0.0) & (p < 1.0)).all(axis=-1)
    least = np.zeros(p.shape[:-1])
    p = p[inside]
    least[inside] = -2.0 * (p * np.log(p) + (1.0 - p) * np.log(1.0 - p)).sum(axis=-1)
    return least


def race(basis: np.ndarray, y: np.ndarray, eta: np.ndarray, owner: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Deviance and log-odds of the best fits among rival models; infinite deviance for those that can't win.

    Model i has the orthonormal ``basis[i]`` (n, p), labels ``y[i]`` and first log-odds ``eta[i]``, and competes with
    the models of the same ``owner``.  The probabilities that a Newton step leads to in a straight line bound the deviance
    from below; a model that stays behind a rival even so is not fitted any further.  Less than ``tie`` counts as 0.
    """
    eta, dev = eta.copy(), deviance(eta, y)
    best = np.full(owner.max(initial=-1) + 1, np.inf)
    active = np.arange(len(owner))
    for _ in range(MAX_STEPS):
        if not active.size:
            break
        q, labels = basis[active], y[active]
        residual, weight = residuals_and_weights(eta[active], labels)
        gradient = (residual[:, None, :] @ q)[:, 0]
        information = (q * weight[:, :, None]).transpose(0, 2, 1) @ q
        step = np.linalg.solve(information + 1e-15 * np.eye(q.shape[2]), gradient[:, :, None])[:, :, 0]
        move = (q @ step[:, :, None])[:, :, 0]
        arrived, endless = settled(np.abs(move).max(axis=1), (gradient * step).sum(axis=1))
        np.minimum.at(best, owner[active], dev[active])
        behind = least_deviance(labels - residual + weight * move) > best[owner[active]] + tie
        dev[active[behind]] = np.inf
        active, move, labels, done = active[~behind], move[~behind], labels[~behind], (arrived | endless)[~behind]
        size = np.ones(len(active))
        reached = deviance(eta[active] + move, labels)
        while (worse := (reached > dev[active] * (1.0 + 1e-12) + 1e-12) & (size > 1e-9)).any():
            size[worse] /= 2.0
            reached[worse] = deviance(eta[active[worse]] + size[worse, None] * move[worse], labels[worse])
        eta[active] += size[:, None] * move
        dev[active] = reached
        active = active[~done & (reached >= tie)]
    return np.where(dev < tie, 0.0, dev), eta


def distinct_columns(X: np.ndarray, tol: float = 1e-7) -> np.ndarray:
    """Indices of the columns that are neither constant nor a linear function of a single earlier column."""
    norm = np.linalg.norm(X, axis=0)
    away = X - X.mean(axis=0)
    spread = np.linalg.norm(away, axis=0)
    kept: list[int] = []
    for j in np.flatnonzero(spread > tol * norm):
        earlier = away[:, kept] / spread[kept]
        left = away[:, [j]] - earlier * (away[:, j] @ earlier)
        if (np.linalg.norm(left, axis=0) > tol * norm[j]).all():
            kept.append(int(j))
    return np.array(kept, dtype=int)


def contenders(basis: np.ndarray, values: np.ndarray, y: np.ndarray, eta: np.ndarray, tie: float,
               tol: float = 1e-7) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns that may lower the deviance of fitted models most, found by one Newton step for each.

    Model i has the orthonormal ``basis[i]`` (n, k), labels ``y[i]``, fitted log-odds ``eta[i]`` and candidate columns
    ``values[i]`` (p, n).  Returns, for each contender, its model, its column, the column's part outside the basis and
    the log-odds after the step.
    """
    residual, weight = residuals_and_weights(eta, y)
    across = basis.transpose(0, 2, 1)
    own = values - (values @ basis) @ across
    own -= (own @ basis) @ across
    left = np.linalg.norm(own, axis=2)
    adds = left > tol * np.linalg.norm(values, axis=2)
    own /= np.where(adds, left, 1.0)[:, :, None]
    weighted = across * weight[:, None, :]
    information = weighted @ basis + 1e-15 * np.eye(basis.shape[2])
    move = own - np.linalg.solve(information, weighted @ own.transpose(0, 2, 1)).transpose(0, 2, 1) @ across
    slope, curve = move @ residual[:, :, None], (move * move) @ weight[:, :, None]
    size = slope / np.maximum(curve, 1e-300)
    move *= size
    likely = np.where(adds, (slope * size)[:, :, 0], -1.0).argmax(axis=1)
    reached = deviance(eta + move[np.arange(len(y)), likely], y)
    least = least_deviance((y - residual)[:, None] + weight[:, None] * move)
    model, column = np.nonzero(adds & (least <= reached[:, None] + tie))
    return model, column, own[model, column], eta[model] + move[model, column]


def selection_steps(X: np.ndarray, y: np.ndarray, draws: np.ndarray, max_steps: int,
                    tie: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Forward selection on several draws of the rows at once: (draws that go on, column added, deviance) of each step.

    ``draws`` (draws, n) holds row numbers.  A column that is a linear function of an earlier one gives the same models, so
    it is never chosen.  Bounds rule out most of the other candidates; the rest are fitted together.
    """
    columns = distinct_columns(X) if len(X) else np.array([], dtype=int)
    running, labels, n = np.arange(len(draws)), y[draws], draws.shape[1]
    values = np.ascontiguousarray(X.T[columns][:, draws].transpose(1, 0, 2))
    basis = np.full((*draws.shape, 1), 1.0 / np.sqrt(max(n, 1)))
    share = np.clip(labels.mean(axis=1, keepdims=True), 1e-12, 1.0 - 1e-12)
    eta = np.repeat(np.log(share / (1.0 - share)), n, axis=1)
    dev = deviance(eta, labels)
    for rank in range(1, max_steps + 1):
        # A further column costs 2, more than what is left to gain.
        on = dev > 2.0
        running, labels, values, basis, eta, dev = running[on], labels[on], values[on], basis[on], eta[on], dev[on]
        if not running.size or not columns.size or rank >= n:
            return
        model, column, own, start = contenders(basis, values, labels, eta, tie)
        start = np.where((deviance(start, labels[model]) < dev[model])[:, None], start, eta[model])
        fits = np.concatenate([basis[model], own[:, :, None]], axis=2)
        reached, odds = race(fits, labels[model], start, model, tie)
        lowest = np.full(len(running), np.inf)
        np.minimum.at(lowest, model, reached)
        fit = np.flatnonzero(np.isfinite(reached) & (reached <= lowest[model] + tie))
        winners, first = np.unique(model[fit], return_index=True)
        first = fit[first]
        better = reached[first] + 2.0 < dev[winners] - tie
        winners, first = winners[better], first[better]
        running, labels, values = running[winners], labels[winners], values[winners]
        basis, eta, dev = fits[first], odds[first], reached[first]
        if not running.size:
            return
        yield running, columns[column[first]], dev


def forward_select_resampled(X: np.ndarray, y: np.ndarray, draws: np.ndarray, max_steps: int = 5, tie: float = 1e-7) -> np.ndarray:
    """Which columns :func:`forward_select` chooses on each of several resamples (draws, p), given their row numbers."""
    chosen = np.zeros((len(draws), X.shape[1]), dtype=bool)
    for draw, column, _ in selection_steps(X, y, draws, max_steps, tie):
        chosen[draw, column] = True
    return chosen
