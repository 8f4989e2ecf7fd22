"""Risk metrics, evaluation and the logistic fitter against direct computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from trendfold.operators import evaluation, logistic, metrics


def test_performance_report_matches_numpy(spark):
    rng = np.random.default_rng(5)
    r = rng.normal(0.0004, 0.01, 300)
    r[10] = -0.2  # a deep loss so the drawdown is material
    days = [dt.date(2010, 1, 1) + dt.timedelta(days=i) for i in range(len(r))]
    df = spark.createDataFrame([(d, float(x)) for d, x in zip(days, r)], "date date, port_ret double")
    got = metrics.performance_report(df, "port_ret").collect()[0].asDict()
    wealth = np.cumprod(1 + r)
    peak = np.maximum.accumulate(np.maximum(wealth, 1.0))
    mdd = float(np.min(wealth / peak - 1))
    growth = float(np.prod(1 + r))
    ann = growth ** (252 / len(r)) - 1
    assert got["sharpe_ratio"] == pytest.approx(r.mean() / r.std(ddof=1) * math.sqrt(252))
    assert got["annual_return"] == pytest.approx(ann)
    assert got["annual_volatility"] == pytest.approx(r.std(ddof=1) * math.sqrt(252))
    assert got["max_drawdown"] == pytest.approx(mdd)
    down = math.sqrt(np.mean(np.minimum(r, 0) ** 2))
    assert got["sortino_ratio"] == pytest.approx(r.mean() * math.sqrt(252) / down)
    assert got["calmar_ratio"] == pytest.approx(ann / abs(mdd))
    assert got["n_days"] == len(r)


def test_drawdown_is_zero_without_losses(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, d), 0.01) for d in range(1, 6)], "date date, port_ret double")
    got = metrics.performance_report(df, "port_ret").collect()[0]
    assert got["max_drawdown"] == 0.0 and got["calmar_ratio"] is None and got["sortino_ratio"] is None


def test_evaluation_against_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for asset in ("a", "b"):
        for i in range(60):
            score = float(np.round(rng.normal(), 1))  # rounding makes ties
            label = 1 if rng.random() < 0.5 + 0.1 * score else -1
            rows.append((asset, i, label, score, 1 if score > 0 else -1))
    rows.append(("c", 0, 1, 0.3, 1))  # a single class
    df = spark.createDataFrame(rows, "asset string, t int, label int, score double, prediction int")
    auc = {r["asset"]: r["auc"] for r in evaluation.roc_auc(df, keys=["asset"]).collect()}
    curve = evaluation.roc_curve(df, keys=["asset"]).collect()
    for asset in ("a", "b"):
        sub = [r for r in rows if r[0] == asset]
        pos = [r[3] for r in sub if r[2] == 1]
        neg = [r[3] for r in sub if r[2] == -1]
        pairs = [1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg]
        assert auc[asset] == pytest.approx(sum(pairs) / len(pairs))
        for pt in (p for p in curve if p["asset"] == asset):
            s = pt["threshold"]
            assert pt["tpr"] == pytest.approx(sum(x >= s for x in pos) / len(pos))
            assert pt["fpr"] == pytest.approx(sum(x >= s for x in neg) / len(neg))
    assert auc["c"] is None
    cm = evaluation.confusion_matrix(df, keys=["asset"]).where("asset = 'c'").collect()
    assert sorted((r["actual"], r["predicted"], r["count"]) for r in cm) == [(-1, -1, 0), (-1, 1, 0), (1, -1, 0), (1, 1, 1)]


@pytest.mark.parametrize("alpha,rho", [(0.0011, 1.0), (0.0012, 0.0), (0.0013, 0.4), (0.05, 1.0)])
def test_logistic_fit_reaches_the_minimum(alpha, rho):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(800, 5))
    X[:, 4] = X[:, 3] * 0.9 + rng.normal(scale=0.1, size=800)  # correlated features
    y = np.where(X @ np.array([0.8, -0.5, 0.0, 0.3, 0.0]) + rng.normal(size=800) > 0, 1.0, -1.0)
    beta = logistic.fit_logistic(X, y, alpha, rho)
    best = logistic.objective(X, y, beta, alpha, rho)
    for _ in range(200):
        probe = beta + rng.normal(scale=1e-3, size=beta.shape)
        assert logistic.objective(X, y, probe, alpha, rho) >= best - 1e-12
    for j in range(6):
        for eps in (1e-5, -1e-5):
            probe = beta.copy()
            probe[j] += eps
            assert logistic.objective(X, y, probe, alpha, rho) >= best - 1e-12
    if rho == 1.0 and alpha == 0.05:
        assert np.sum(np.abs(beta[:5]) > 1e-6) < 5  # a strong L1 penalty removes features


@pytest.mark.parametrize("start", [np.zeros(6), np.ones(6), np.array([1.0, -1, 0, 0, 2, 0])])
def test_penalised_quadratic_is_solved_from_any_start(start):
    rng = np.random.default_rng(8)
    for lam in (0.0, 0.01, 0.3, 5.0):
        rows = rng.normal(size=(40, 6)) @ (np.eye(6) + 0.5)
        hess, slope = rows.T @ rows / 40, rng.normal(size=6)
        z = logistic._lasso_point(hess, slope, lam, start)
        pull = slope + hess @ z
        free = np.append(z[:5] != 0, True)
        np.testing.assert_allclose(pull[free], -lam * np.append(np.sign(z[:5]), 0)[free], atol=1e-9)
        assert (np.abs(pull[~free]) <= lam + 1e-9).all()


def test_a_group_without_training_rows_has_no_fit(spark):
    rows = [("new", "test", 1, 0.5), *(("old", "train", 1 if i % 3 else -1, i / 10) for i in range(9))]
    table = spark.createDataFrame(rows, "asset string, role string, label int, z double")
    grid = [{"param_id": 7, "penalty": "l2", "alpha": 0.01, "l1_ratio": None}]
    assert [(r.asset, r.param_id, r.n_train) for r in logistic.fit_per_asset(table, grid, ["z"]).collect()] == [("old", 7, 9)]


def test_rows_are_placed_by_each_model_without_a_sort_of_their_copies(spark):
    rows = [("a", 0, 1.0), ("a", 1, 3.0), ("a", 2, 1.0), ("a", 3, None), ("b", 4, 1.0)]
    models = [("a", 1, 0.5, [2.0]), ("a", 2, 0.0, [-1.0]), ("c", 1, 0.0, [1.0])]
    table = spark.createDataFrame(rows, "asset string, row int, z double")
    fits = spark.createDataFrame(models, "asset string, param_id long, intercept double, coef array<double>")
    judged = logistic.judge_rows(table, fits, ["z"], keys=["asset"])
    assert {(r.row, r.param_id): (r.margin, r.place) for r in judged.collect()} == {
        (0, 1): (2.5, 2.5), (1, 1): (6.5, 4.0), (2, 1): (2.5, 2.5), (3, 1): (0.5, 1.0),
        (0, 2): (-1.0, 2.5), (1, 2): (-3.0, 1.0), (2, 2): (-1.0, 2.5), (3, 2): (0.0, 4.0),
    }
    assert "Window" not in judged._jdf.queryExecution().toString()


def test_rank_auc_with_ties():
    assert logistic.rank_auc(np.array([0.1, 0.1, 0.3, 0.2]), np.array([1, -1, 1, -1])) == pytest.approx(0.625)
    assert logistic.rank_auc(np.array([0.1, 0.2]), np.array([1, 1])) is None


def test_sequence_windows_keep_nulls(spark):
    from trendfold.operators.validation import sequence_windows

    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    vals = [None if i % 10 == 3 else float(i) for i in range(70)]
    df = spark.createDataFrame([("a", d, "train", v) for d, v in zip(days, vals)], "asset string, date date, split string, x_t double")
    rows = sequence_windows(df, steps=63).orderBy("date").collect()
    assert len(rows) == 7
    for k, r in enumerate(rows):
        i = 63 + k
        assert r["x"] == vals[i - 63:i] and r["y"] == vals[i] and r["date"] == days[i]
