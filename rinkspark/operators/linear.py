"""Linear models fitted from sufficient statistics aggregated on Spark.

Only p-by-p summaries reach the driver (p is the number of fixed effects),
so the fits scale with the cluster, not with the driver.

* :func:`ols_cluster_robust`: least squares with standard errors clustered
  by a group column (sandwich estimator with the usual small-sample factor).
* :func:`random_intercept_reml`: linear mixed model with one normal random
  intercept per group, fitted by restricted maximum likelihood.  With
  variance ratio ``lam = tau2 / sigma2`` the inverse covariance of a group
  of size n is ``(I - c J) / sigma2`` with ``c = lam / (1 + n lam)``, so
  X'V^-1 X, X'V^-1 y and y'V^-1 y need only global cross products and, per
  group size n, sums of s s', s t and t^2 over groups (s = column sums of X
  in the group, t = sum of y).  Those are aggregated on Spark once; the
  likelihood is then profiled over ``lam`` on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkspark.session import stored


def _materialised(df: DataFrame, columns: list[str]) -> DataFrame:
    """The model columns written once as a Parquet table under the
    session's shared folder and read back.

    The fits read their input in two or more passes; without this each pass
    would replay the whole derivation of the rows.  The written table also
    cuts the lineage, so a lost executor costs a re-read, not a rebuild."""
    return stored(df.select(*dict.fromkeys(columns)), "fit-input")


def _cross_sums(df: DataFrame, xs: list[str], y: str) -> tuple[np.ndarray, np.ndarray, float, int]:
    p = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y) * F.col(y)).alias("yy")]
    for i in range(p):
        aggs.append(F.sum(F.col(xs[i]) * F.col(y)).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"xx{i}_{j}"))
    r = df.agg(*aggs).first()
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"] or 0.0
    xy = np.array([r[f"xy{i}"] or 0.0 for i in range(p)])
    return xx, xy, float(r["yy"] or 0.0), int(r["n"])


def ols_cluster_robust(df: DataFrame, xs: list[str], y: str, group: str) -> dict:
    """OLS coefficients and cluster-robust standard errors.

    Returns ``{"beta", "se", "n", "groups"}``.  The meat is
    sum over groups of (X_g' e_g)(X_g' e_g)', computed by a second pass that
    sums scores per group on Spark and then their outer products."""
    df = _materialised(df, [group, *xs, y])
    xx, xy, _, n = _cross_sums(df, xs, y)
    beta = np.linalg.solve(xx, xy)
    resid = F.col(y) - sum((F.lit(float(b)) * F.col(x) for b, x in zip(beta, xs)), F.lit(0.0))
    scores = df.groupBy(group).agg(*[F.sum(F.col(x) * resid).alias(f"s{i}") for i, x in enumerate(xs)])
    p = len(xs)
    aggs = [F.count(F.lit(1)).alias("g")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}_{j}"))
    r = scores.agg(*aggs).first()
    meat = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            meat[i, j] = meat[j, i] = r[f"m{i}_{j}"] or 0.0
    g = int(r["g"])
    bread = np.linalg.inv(xx)
    factor = (g / (g - 1)) * ((n - 1) / (n - p)) if g > 1 and n > p else float("nan")
    cov = factor * bread @ meat @ bread
    return {"beta": beta, "se": np.sqrt(np.clip(np.diag(cov), 0, None)), "n": n, "groups": g}


def group_size_summaries(df: DataFrame, xs: list[str], y: str, group: str) -> list[dict]:
    """Per distinct group size n: number of groups and sums over groups of
    s s', s t and t^2 (s = per-group column sums of X, t = sum of y)."""
    p = len(xs)
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_t"),
                                *[F.sum(x).alias(f"_s{i}") for i, x in enumerate(xs)])
    aggs = [F.count(F.lit(1)).alias("groups"), F.sum(F.col("_t") * F.col("_t")).alias("tt")]
    for i in range(p):
        aggs.append(F.sum(F.col(f"_s{i}") * F.col("_t")).alias(f"st{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"ss{i}_{j}"))
    out = []
    for r in per.groupBy("_n").agg(*aggs).collect():
        ss = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                ss[i, j] = ss[j, i] = r[f"ss{i}_{j}"]
        out.append({"n": int(r["_n"]), "groups": int(r["groups"]), "ss": ss,
                    "st": np.array([r[f"st{i}"] for i in range(p)]), "tt": float(r["tt"])})
    return out


def _reml_parts(lam: float, xx, xy, yy, n_rows, sizes):
    p = xx.shape[0]
    a = xx.copy()
    b = xy.copy()
    c_yy = yy
    logdet_h = 0.0
    for s in sizes:
        c = lam / (1.0 + s["n"] * lam)
        a -= c * s["ss"]
        b -= c * s["st"]
        c_yy -= c * s["tt"]
        logdet_h += s["groups"] * math.log1p(s["n"] * lam)
    beta = np.linalg.solve(a, b)
    rss = c_yy - beta @ b
    sigma2 = rss / (n_rows - p)
    sign, logdet_a = np.linalg.slogdet(a)
    ll = -0.5 * (logdet_h + logdet_a + (n_rows - p) * math.log(max(sigma2, 1e-300)))
    return ll, beta, sigma2, a


def random_intercept_reml(df: DataFrame, xs: list[str], y: str, group: str) -> dict:
    """REML fit of y = X b + u_group + e.  Returns beta, se, the group
    variance ``tau2`` and residual variance ``sigma2``."""
    df = _materialised(df, [group, *xs, y])
    xx, xy, yy, n = _cross_sums(df, xs, y)
    sizes = group_size_summaries(df, xs, y, group)
    f = lambda t: -_reml_parts(math.exp(t), xx, xy, yy, n, sizes)[0]
    # Coarse grid on log(lam), then golden-section refinement.
    grid = np.linspace(-12, 8, 81)
    vals = [f(t) for t in grid]
    k = int(np.argmin(vals))
    lo, hi = grid[max(k - 1, 0)], grid[min(k + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    c, d = hi - g * (hi - lo), lo + g * (hi - lo)
    for _ in range(100):
        if f(c) < f(d):
            hi = d
        else:
            lo = c
        c, d = hi - g * (hi - lo), lo + g * (hi - lo)
    t = (lo + hi) / 2
    # The boundary lam -> 0 (no group variance) is compared explicitly.
    ll0, beta0, s0, a0 = _reml_parts(0.0, xx, xy, yy, n, sizes)
    ll, beta, sigma2, a = _reml_parts(math.exp(t), xx, xy, yy, n, sizes)
    lam = math.exp(t)
    if ll0 >= ll:
        ll, beta, sigma2, a, lam = ll0, beta0, s0, a0, 0.0
    cov = sigma2 * np.linalg.inv(a)
    return {"beta": beta, "se": np.sqrt(np.clip(np.diag(cov), 0, None)), "sigma2": float(sigma2),
            "tau2": float(lam * sigma2), "n": n, "loglik": float(ll)}
