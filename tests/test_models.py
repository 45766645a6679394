"""Model and approximation jobs against dense or exact computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkspark import jobs
from rinkspark.operators.linear import ols_cluster_robust, random_intercept_reml
from rinkspark.operators.resample import bootstrap_ratio
from rinkspark.operators.stats import exact_auc
from rinkspark.plans import xg


def _panel(seed=3, groups=40):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        u = rng.normal(0, 0.8)
        for k in range(int(rng.integers(1, 9))):
            x1, x2 = float(rng.normal()), float(rng.integers(0, 2))
            y = 1.0 + 0.5 * x1 - 0.3 * x2 + u + rng.normal(0, 1.0)
            rows.append((g, 1.0, x1, x2, y))
    return rows


def _dense_reml(rows):
    g = np.array([r[0] for r in rows])
    X = np.array([r[1:4] for r in rows])
    y = np.array([r[4] for r in rows])
    Z = (g[:, None] == np.unique(g)[None, :]).astype(float)
    n, p = X.shape
    best = None
    for t in np.linspace(-8, 4, 3001):
        lam = math.exp(t)
        H = np.eye(n) + lam * Z @ Z.T
        Hi = np.linalg.inv(H)
        A = X.T @ Hi @ X
        b = np.linalg.solve(A, X.T @ Hi @ y)
        r = y - X @ b
        s2 = r @ Hi @ r / (n - p)
        ll = -0.5 * (np.linalg.slogdet(H)[1] + np.linalg.slogdet(A)[1] + (n - p) * math.log(s2))
        if best is None or ll > best[0]:
            best = (ll, b, s2, lam * s2, np.sqrt(np.diag(s2 * np.linalg.inv(A))))
    return best


def test_reml_matches_dense_algebra(spark):
    rows = _panel()
    df = spark.createDataFrame(rows, "g int, c double, x1 double, x2 double, y double").repartition(5)
    fit = random_intercept_reml(df, ["c", "x1", "x2"], "y", "g")
    ll, b, s2, t2, se = _dense_reml(rows)
    assert np.allclose(fit["beta"], b, atol=2e-3)
    assert math.isclose(fit["sigma2"], s2, rel_tol=1e-2)
    assert math.isclose(fit["tau2"], t2, rel_tol=3e-2)
    assert np.allclose(fit["se"], se, rtol=1e-2)


def test_cluster_robust_ols_matches_numpy(spark):
    rows = _panel(seed=5)
    df = spark.createDataFrame(rows, "g int, c double, x1 double, x2 double, y double").repartition(3)
    fit = ols_cluster_robust(df, ["c", "x1", "x2"], "y", "g")
    g = np.array([r[0] for r in rows])
    X = np.array([r[1:4] for r in rows])
    y = np.array([r[4] for r in rows])
    b = np.linalg.lstsq(X, y, rcond=None)[0]
    e = y - X @ b
    bread = np.linalg.inv(X.T @ X)
    meat = sum(np.outer(X[g == k].T @ e[g == k], X[g == k].T @ e[g == k]) for k in np.unique(g))
    G, N, K = len(np.unique(g)), len(y), X.shape[1]
    cov = G / (G - 1) * (N - 1) / (N - K) * bread @ meat @ bread
    assert np.allclose(fit["beta"], b, atol=1e-9)
    assert np.allclose(fit["se"], np.sqrt(np.diag(cov)), rtol=1e-6)


def test_bootstrap_is_stable_and_ordered(spark):
    rows = [(p, o, float((p * 7 + o) % 5), float(600 + (p * 13 + o) % 300)) for p in range(60) for o in (1, 2)]
    cells = spark.createDataFrame(rows, "player_id bigint, offset int, pts double, toi double")
    a = {r.offset: r for r in bootstrap_ratio(cells, "player_id", "offset", "pts", "toi", 200, 11).collect()}
    b = {r.offset: r for r in bootstrap_ratio(cells.repartition(7), "player_id", "offset", "pts", "toi", 200, 11).collect()}
    for o in (1, 2):
        assert a[o].lo <= a[o].hi and a[o].replicates == 200
        assert math.isclose(a[o].lo, b[o].lo) and math.isclose(a[o].hi, b[o].hi)
        full = sum(r[2] for r in rows if r[1] == o) / sum(r[3] for r in rows if r[1] == o)
        assert a[o].lo <= full <= a[o].hi


def test_exact_auc_with_ties(spark):
    rows = [(0.1, 0), (0.1, 1), (0.2, 0), (0.3, 1), (0.3, 0), (0.9, 1)]
    df = spark.createDataFrame([("g", s, y) for s, y in rows], "k string, s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(exact_auc(df, ["k"], "s", "y", buckets=3).first().auc, want)


def test_approx_shooters_within_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {(r.season, r.team): r.n_shooters for r in jobs.approx_distinct_shooters(spark, tables).collect()}
    loaded = jobs._loaded(spark, tables)
    exact = {(r.season, r.team): r.n for r in loaded.groupBy("season", "team").agg(
        F.count_distinct(F.when(F.col("shooter_id") != 0, F.col("shooter_id"))).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 0)


def test_approx_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    loaded = jobs._loaded(spark, tables).filter(F.col("x_goal").isNotNull()).withColumn(
        "st", F.upper(F.trim("shot_type")))
    values = {}
    for r in loaded.select("season", "st", "x_goal").collect():
        values.setdefault((r.season, r.st), []).append(r.x_goal)
    for r in jobs.approx_xg_quantiles(spark, tables).collect():
        v = sorted(values[(r.season, r.shot_type)])
        n = len(v)
        assert r.n_shots == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = v[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = v[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= got <= hi


def test_xg_model_beats_constant_rate(spark, data_root):
    tables = f"{data_root}/sf0.01"
    shots = xg.model_shots(spark.read.parquet(f"{tables}/shot_rows.parquet"))
    scored = xg.fit_and_score(shots, "logistic")
    test_n = shots.filter("season = 2024").count()
    assert scored.count() == test_n
    assert scored.filter((F.col("p_goal") < 0) | (F.col("p_goal") > 1)).count() == 0
    s = scored.withColumn("k", F.lit(1))
    auc = exact_auc(s, ["k"], "p_goal", "label").first().auc
    from rinkspark.operators.stats import log_loss_term
    ll = s.agg(F.avg(log_loss_term(F.col("p_goal"), F.col("label")))).first()[0]
    base = xg.baseline_log_loss(shots).first()[0]
    assert auc >= 0.70 and ll < base


def test_exact_auc_with_known_bounds_matches_pairwise_count(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in ("a", "b"):
        for _ in range(300):
            # Scores rounded to force ties; a few fall outside the stated bounds.
            s = float(np.round(rng.uniform(-0.1, 1.1), 2))
            rows.append((k, s, int(rng.random() < 0.3 + 0.4 * min(max(s, 0.0), 1.0))))
    df = spark.createDataFrame(rows, "k string, s double, y int").repartition(4)
    got = {r.k: r.auc for r in exact_auc(df, ["k"], "s", "y", buckets=7, bounds=(0.0, 1.0)).collect()}
    for k in ("a", "b"):
        pos = [s for kk, s, y in rows if kk == k and y == 1]
        neg = [s for kk, s, y in rows if kk == k and y == 0]
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert math.isclose(got[k], want, rel_tol=1e-12)


def test_ridge_fit_matches_dense_algebra():
    from rinkspark.plans.ridge import ridge_fit
    rng = np.random.default_rng(4)
    design = rng.normal(size=(60, 90)) * (rng.random((60, 90)) < 0.3)
    y = rng.normal(size=60)
    rows, columns = np.nonzero(design)
    centred = design - design.mean(axis=0)
    want = np.linalg.solve(centred.T @ centred / 60 + 0.05 * np.eye(90), centred.T @ (y - y.mean()) / 60)
    assert np.allclose(ridge_fit(rows, columns, design[rows, columns], y, 0.05), want, atol=1e-9)


def test_ridge_ranks_every_league_season(spark, data_root):
    rows = jobs.ridge_plus_minus(spark, f"{data_root}/sf0.001").toPandas()
    assert len(rows) and np.isfinite(rows["rapm"]).all() and (rows["toi_hours"] > 0).all()
    for _, season in rows.groupby(["league_code", "season"]):
        ordered = season.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, len(season) + 1)) and ordered["rapm"].is_monotonic_decreasing


def test_xg_divergences_add_up(spark, data_root):
    tables = f"{data_root}/sf0.01"
    groups = jobs.xg_divergences(spark, tables).collect()
    rated = jobs._t(spark, tables, "shot_rows").where("season = 2024 AND xGoal IS NOT NULL AND source_file LIKE '%2024%'")
    exact = rated.select("source_file", "shotID", "goal", "xGoal").distinct().toPandas()
    assert sum(g.n_shots for g in groups) == len(exact)
    assert sum(g.n_shots * g.goal_rate for g in groups) == pytest.approx(exact.goal.sum())
    assert sum(g.n_shots * g.vendor_mean for g in groups) == pytest.approx(exact.xGoal.sum())
    for g in groups:
        own, vendor = abs(g.own_mean - g.goal_rate), abs(g.vendor_mean - g.goal_rate)
        assert g.nearer == ("own" if own < vendor else "vendor" if vendor < own else "equal")
