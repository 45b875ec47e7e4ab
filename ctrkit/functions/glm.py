"""Elastic-net logistic regression on weighted distinct feature vectors.

The click model of one segment is fitted from its distinct feature vectors
``X`` with row counts ``n`` and click counts ``c`` (a row set of ``sum(n)``
rows). Aggregating first loses nothing: the likelihood depends on the rows
only through these counts.

Objective over standardized weights ``b`` with an unpenalised intercept::

    mean log-loss + lam * (alpha * |b|_1 + (1 - alpha) / 2 * |b|_2^2)

Features are standardized by the row set's mean and sample deviation
(divisor ``N - 1``); a constant feature gets weight 0. The penalty path runs
from ``lam_max`` (all weights zero) down to ``ratio * lam_max`` on a log
scale. Each point is solved exactly by proximal Newton steps with a
backtracking line search. With up to four features the quadratic subproblem is
solved exactly by sign pattern (a small linear system checked against the
optimality conditions); coordinate descent is the fallback. Weights are
reported on the original feature scale.

Every point is then tested against the optimality conditions: at the minimum the
gradient of the log-loss cancels that of the penalty. A fit that misses them
raises ``FitError``, so no half-finished model is ever reported.

This is plain NumPy: it runs inside a grouped pandas task, one segment at a
time, on a few thousand vectors at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ALPHA = 0.5
N_LAMBDA = 100
LAMBDA_RATIO = 1e-4
MAX_GAP = 1e-7  # of the mean log-loss per standard deviation; solved fits stay far below


class FitError(ArithmeticError):
    """A fit that is not at its minimum."""


@dataclass
class PathPoint:
    k: int
    lam: float
    deviance: float
    intercept: float
    weights: np.ndarray  # original scale


@dataclass
class Path:
    n: int
    lam_max: float
    mean: np.ndarray
    sd: np.ndarray
    points: list

    def chosen(self) -> int:
        """Index of the lowest deviance. Along the path the deviance falls as the
        penalty does, so that is the last point; on large segments the computed
        values differ by less than their rounding. Without a feature to fit all
        points are equal, and the first is chosen."""
        return len(self.points) - 1 if self.lam_max > 0 else 0


def standardize(X: np.ndarray, n: np.ndarray):
    """Count-weighted mean and sample deviation of each column."""
    N = n.sum()
    mean = (n[:, None] * X).sum(axis=0) / N
    var = (n[:, None] * (X - mean) ** 2).sum(axis=0) / (N - 1) if N > 1 else np.zeros(X.shape[1])
    constant = X.min(axis=0) == X.max(axis=0)  # exact, where rounding leaves a small deviation
    return mean, np.where(constant, 0.0, np.sqrt(np.maximum(var, 0.0)))


def _loglik(eta, n, c):
    return float(np.sum(c * eta - n * np.logaddexp(0.0, eta)))


def _penalty(b, lam, alpha):
    return lam * (alpha * np.abs(b).sum() + 0.5 * (1.0 - alpha) * np.dot(b, b))


def _soft(x, t):
    return np.sign(x) * max(abs(x) - t, 0.0)


def _pattern_solution(g, H, theta, l1, l2, signs):
    """Minimiser of the quadratic model for one sign pattern of the
    penalised weights (0 = held at zero), or None if it is not optimal."""
    p_dim = len(theta)
    s = np.concatenate([[0.0], signs])
    act = np.concatenate([[True], signs != 0])
    idx = np.where(act)[0]
    M = H[np.ix_(idx, idx)].copy()
    M[1:, 1:] += l2 * np.eye(len(idx) - 1)
    rhs = g[idx] + (H @ theta)[idx] - l1 * s[idx]
    try:
        u_act = np.linalg.solve(M, rhs)
    except np.linalg.LinAlgError:
        return None
    u = np.zeros(p_dim)
    u[idx] = u_act
    if np.any(np.sign(u_act[1:]) != s[idx][1:]):
        return None
    grad = -g + H @ (u - theta)
    slack = 1e-12 * (1.0 + l1 + np.abs(grad).max())
    if np.any(np.abs(grad[~act]) > l1 + slack):
        return None
    return u


def _subproblem(g, H, theta, lam, alpha):
    """Exact minimiser of -g.d + d'Hd/2 + penalty(theta + d) over u = theta + d.

    The penalised weights are few, so the minimiser is found by sign
    pattern: the pattern of ``theta`` is tried first (usually right along a
    warm-started path), then every pattern; the first that satisfies the
    optimality conditions is the unique minimiser. None if none does
    (numerically degenerate), in which case the caller falls back to
    coordinate descent.
    """
    l1, l2 = lam * alpha, lam * (1.0 - alpha)
    k = len(theta) - 1
    first = np.sign(theta[1:])
    u = _pattern_solution(g, H, theta, l1, l2, first)
    if u is not None:
        return u
    for pattern in np.array(np.meshgrid(*[[0.0, 1.0, -1.0]] * k, indexing="ij")).reshape(k, -1).T:
        u = _pattern_solution(g, H, theta, l1, l2, pattern)
        if u is not None:
            return u
    return None


def solve(Z, n, c, lam, alpha=ALPHA, theta=None, tol=1e-12, max_newton=200, max_cd=10_000):
    """Exact minimiser at one penalty. ``theta`` = (intercept, b...) starts
    the search (warm start along a path). Returns the new theta."""
    N = n.sum()
    A = np.hstack([np.ones((Z.shape[0], 1)), Z])
    p_dim = A.shape[1]
    theta = np.zeros(p_dim) if theta is None else theta.astype(float).copy()

    def objective(t):
        return -_loglik(A @ t, n, c) / N + _penalty(t[1:], lam, alpha)

    f = objective(theta)
    for _ in range(max_newton):
        eta = A @ theta
        p = 1.0 / (1.0 + np.exp(-eta))
        g = A.T @ (c - n * p) / N              # gradient of mean log-likelihood
        w = n * p * (1.0 - p) / N
        H = (A * w[:, None]).T @ A + 1e-300 * np.eye(p_dim)
        exact = _subproblem(g, H, theta, lam, alpha) if p_dim <= 5 else None
        # Coordinate descent on the quadratic model around theta, when the
        # exact pattern search does not apply.
        u = theta.copy() if exact is None else exact
        for _ in range(0 if exact is not None else max_cd):
            delta = 0.0
            for j in range(p_dim):
                h = H[j, j]
                s = -g[j] + H[j] @ (u - theta) - h * u[j]
                if j == 0:
                    new = -s / h if h > 0 else u[j]
                else:
                    new = _soft(-s, lam * alpha) / (h + lam * (1.0 - alpha)) if h + lam > 0 else 0.0
                delta = max(delta, abs(new - u[j]))
                u[j] = new
            if delta <= tol * (1.0 + np.abs(u).max()):
                break
        d = u - theta
        if np.abs(d).max() <= tol * (1.0 + np.abs(theta).max()):
            break
        decrease = -g @ d + _penalty(u[1:], lam, alpha) - _penalty(theta[1:], lam, alpha)
        # Backtracking on the true objective. Near the optimum the predicted
        # decrease is below rounding, so a full step that keeps the
        # objective within rounding is taken as it is.
        roundoff = 1e-14 * max(1.0, abs(f))
        step, cand, fc = 1.0, u, objective(u)
        for _ in range(60):
            if fc <= f + 1e-4 * step * decrease or (step == 1.0 and fc <= f + roundoff):
                break
            step *= 0.5
            cand = theta + step * d
            fc = objective(cand)
        if fc > f + roundoff:
            break
        theta, f = cand, fc
    return theta


def optimality_gap(Z, n, c, theta, lam, alpha=ALPHA) -> float:
    """How far a point is from meeting the optimality conditions: the largest
    gradient left over, not a number if the fit broke down."""
    residual = c - n / (1.0 + np.exp(-(theta[0] + Z @ theta[1:])))
    g, b = Z.T @ residual / n.sum(), theta[1:]
    at_zero = np.maximum(np.abs(g) - lam * alpha, 0.0)
    moved = np.abs(g - lam * (alpha * np.sign(b) + (1.0 - alpha) * b))
    return float(np.max(np.append(np.where(b == 0, at_zero, moved), abs(residual.sum() / n.sum()))))


def fit_path(X, n, c, alpha=ALPHA, n_lambda=N_LAMBDA, ratio=LAMBDA_RATIO) -> Path:
    """The whole regularisation path of one row set (warm-started)."""
    X = np.asarray(X, dtype=float)
    n = np.asarray(n, dtype=float)
    c = np.asarray(c, dtype=float)
    N = n.sum()
    mean, sd = standardize(X, n)
    active = sd > 0
    Z = np.zeros_like(X)
    Z[:, active] = (X[:, active] - mean[active]) / sd[active]
    ybar = c.sum() / N
    score = np.abs(Z.T @ (c - n * ybar))
    lam_max = float(score[active].max() / (alpha * N)) if active.any() else 0.0
    ks = np.arange(n_lambda)
    lams = lam_max * 10.0 ** (np.log10(ratio) * ks / (n_lambda - 1)) if n_lambda > 1 else np.array([lam_max])
    theta = np.zeros(X.shape[1] + 1)
    theta[0] = np.log(ybar / (1.0 - ybar)) if 0 < ybar < 1 else 0.0
    points = []
    Za = Z[:, active]
    for k, lam in zip(ks, lams):
        t = solve(Za, n, c, float(lam), alpha, np.concatenate([[theta[0]], theta[1:][active]]))
        gap = optimality_gap(Za, n, c, t, float(lam), alpha)
        if not gap <= MAX_GAP:
            raise FitError(f"penalty {lam:g}: a gradient of {gap:g} is left")
        theta = np.zeros(X.shape[1] + 1)
        theta[0] = t[0]
        theta[1:][active] = t[1:]
        eta = theta[0] + Z @ theta[1:]
        dev = -2.0 * _loglik(eta, n, c) / N
        w = np.zeros(X.shape[1])
        w[active] = theta[1:][active] / sd[active]
        intercept = float(theta[0] - np.dot(w, mean))
        points.append(PathPoint(int(k), float(lam), float(dev), intercept, w))
    return Path(int(N), lam_max, mean, sd, points)
