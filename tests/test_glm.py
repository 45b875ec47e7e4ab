"""The elastic-net solver: optimality at every path point, agreement of the
aggregated fit with a fit on raw rows, and the path's fixed points."""

import numpy as np
import pandas as pd

from ctrkit.functions import glm
from ctrkit.operators.modelling import fit_paths


def _data(seed=3, groups=400):
    rng = np.random.default_rng(seed)
    X = rng.uniform(0.0, 0.2, size=(groups, 3))
    n = rng.integers(1, 20, groups).astype(float)
    p = 1.0 / (1.0 + np.exp(-(-3.0 + 6 * X[:, 0] + 9 * X[:, 1] + 2 * X[:, 2])))
    c = rng.binomial(n.astype(int), p).astype(float)
    return X, n, c


def _kkt(path, X, n, c, k):
    pt = path.points[k]
    b = pt.weights * path.sd
    b0 = pt.intercept + pt.weights @ path.mean
    Z = (X - path.mean) / path.sd
    pr = 1.0 / (1.0 + np.exp(-(b0 + Z @ b)))
    g = Z.T @ (c - n * pr) / n.sum()
    lam = pt.lam
    res = [abs(g[j] - lam * 0.5 * b[j] - lam * 0.5 * np.sign(b[j])) if b[j] != 0
           else max(0.0, abs(g[j]) - lam * 0.5) for j in range(3)]
    return max(res), abs((c - n * pr).sum() / n.sum())


def test_every_point_is_optimal():
    X, n, c = _data()
    path = glm.fit_path(X, n, c)
    assert len(path.points) == 100
    for k in (0, 1, 30, 60, 99):
        stationarity, intercept_grad = _kkt(path, X, n, c, k)
        assert stationarity < 1e-9 and intercept_grad < 1e-9


def test_path_ends_and_choice():
    X, n, c = _data()
    path = glm.fit_path(X, n, c)
    assert np.all(path.points[0].weights == 0)
    assert abs(path.points[-1].lam - 1e-4 * path.lam_max) < 1e-15
    lams = [p.lam for p in path.points]
    assert all(a > b for a, b in zip(lams, lams[1:]))
    devs = [p.deviance for p in path.points]
    assert path.chosen() == int(np.argmin(devs))


def test_aggregated_equals_raw_rows():
    X, n, c = _data(groups=60)
    agg = glm.fit_path(X, n, c)
    # The same rows one by one: each vector repeated n times, c of them clicks.
    rows_x, rows_y = [], []
    for x, ni, ci in zip(X, n.astype(int), c.astype(int)):
        rows_x += [x] * ni
        rows_y += [1.0] * ci + [0.0] * (ni - ci)
    raw = glm.fit_path(np.array(rows_x), np.ones(len(rows_y)), np.array(rows_y))
    for k in (0, 50, 99):
        assert abs(agg.points[k].intercept - raw.points[k].intercept) < 1e-7
        assert np.allclose(agg.points[k].weights, raw.points[k].weights, atol=1e-6)


def test_constant_feature_gets_zero_weight():
    X, n, c = _data()
    X[:, 1] = 0.05
    path = glm.fit_path(X, n, c)
    assert all(p.weights[1] == 0 for p in path.points)
    assert path.sd[1] == 0


def test_grouped_spark_fit_matches_local(spark):
    X, n, c = _data(groups=50)
    rows = []
    for x, ni, ci in zip(X, n.astype(int), c.astype(int)):
        rows += [("seg", "all", *map(float, x), 1)] * ci + [("seg", "all", *map(float, x), 0)] * (ni - ci)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["subcat", "scope", "agectr", "genctr",
                                                           "geoctr", "clk"]))
    local = glm.fit_path(X, n, c)
    grouped = {r["k"]: r for r in fit_paths(df).collect()}
    for k in (0, 99):
        assert abs(grouped[k]["intercept"] - local.points[k].intercept) < 1e-9
        assert abs(grouped[k]["deviance"] - local.points[k].deviance) < 1e-12


def test_weak_signals_on_huge_segments_choose_the_last_penalty():
    X, n, c = _data(groups=50)
    n = n * 1e8
    rng = np.random.default_rng(1)
    c = np.round(n * (0.01 + 1e-7 * rng.random(len(n))))
    path = glm.fit_path(X, n, c)
    assert path.lam_max > 0 and path.chosen() == len(path.points) - 1
