"""Penalised logistic regression fitted per group with ``applyInPandas``.

Scaling, splitting and fold assignment happen in Spark; each group (an asset,
or an asset and fold) then holds at most one contract's daily feature rows,
a size bounded by the trading calendar.  Inside the group a small NumPy
proximal-Newton solver minimises

    mean log(1 + exp(-y (w.z + b))) + alpha (rho |w|_1 + (1 - rho) |w|^2 / 2)

to optimality (``b`` unpenalised).  The L1 weight ``rho`` is 1 for ``l1``, 0
for ``l2`` and ``l1_ratio`` for ``elasticnet``, so the 54-row grid holds only
18 distinct objectives; each is fitted once and reported for every candidate
that shares it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Z_FEATURES = ["z_1", "z_21", "z_63", "z_126", "z_252"]


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions with the task instead of importing it on the workers.

    Group fitters are plain NumPy code; shipping them by value means Python
    workers need only NumPy and pandas, not this package on their path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def l1_weight(penalty: str, l1_ratio: float | None) -> float:
    """Share of the penalty on the L1 norm for a candidate's penalty name."""
    if penalty == "l1":
        return 1.0
    if penalty == "l2":
        return 0.0
    if penalty == "elasticnet":
        return float(l1_ratio or 0.0)
    raise ValueError(f"unknown penalty {penalty!r}")


def objective(X: np.ndarray, y: np.ndarray, beta: np.ndarray, alpha: float, rho: float) -> float:
    """Penalised mean logistic loss; ``beta`` holds the weights then the intercept."""
    d = X.shape[1]
    margin = y * (X @ beta[:d] + beta[d])
    w = beta[:d]
    return float(np.mean(np.logaddexp(0.0, -margin)) + alpha * (rho * np.abs(w).sum() + 0.5 * (1.0 - rho) * w @ w))


def _loss(margin: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean logistic loss of margins and each row's probability of the wrong label."""
    return float(np.mean(np.logaddexp(0.0, -margin))), 0.5 * (1.0 - np.tanh(0.5 * margin))


def _lasso_point(hess: np.ndarray, slope: np.ndarray, lam1: float, start: np.ndarray) -> np.ndarray:
    """The ``z`` of least ``z.hess.z / 2 + slope.z + lam1 |z|_1``, the last entry of ``z`` not penalised.

    With the right signs this is one linear system.  They are taken from ``start`` and
    mended until they agree with its solution; coordinate descent serves where that does
    not end.
    """
    if lam1 == 0.0:
        return np.linalg.solve(hess, -slope)
    last = len(slope) - 1
    sign = np.sign(start)
    sign[last] = 0.0
    used = start != 0.0
    used[last] = True
    for _ in range(2 * len(slope)):
        z = np.zeros(len(slope))
        z[used] = np.linalg.solve(hess[np.ix_(used, used)], -(slope + lam1 * sign)[used])
        crossed = used & (z * sign < 0.0)
        pull = slope + hess @ z
        wanted = ~used & (np.abs(pull) > lam1 * (1.0 + 1e-12))
        if not crossed.any() and not wanted.any():
            return z
        used = (used & ~crossed) | wanted
        sign = np.where(wanted, -np.sign(pull), sign * used)

    z = start.copy()
    for _ in range(500):
        biggest = 0.0
        for j in range(last + 1):
            r = slope[j] + hess[j] @ z - hess[j, j] * z[j]
            shrunk = r if j == last else np.sign(r) * max(abs(r) - lam1, 0.0)
            new = -shrunk / hess[j, j]
            biggest = max(biggest, abs(new - z[j]))
            z[j] = new
        if biggest < 1e-15:
            break
    return z


def fit_logistic(
    X: np.ndarray,
    y: np.ndarray,
    alpha: float,
    rho: float,
    start: np.ndarray | None = None,
    *,
    tol: float = 1e-13,
    max_newton: int = 100,
) -> np.ndarray:
    """Minimise :func:`objective` by proximal Newton steps with backtracking."""
    n, d = X.shape
    signed = np.column_stack((X, np.ones(n))) * y[:, None]
    beta = np.zeros(d + 1) if start is None else start.astype(float).copy()
    lam1, lam2 = alpha * rho, alpha * (1.0 - rho)

    def judged(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, p_wrong = _loss(signed @ point)
        w = point[:d]
        return loss + lam1 * float(np.abs(w).sum()) + 0.5 * lam2 * float(w @ w), p_wrong

    f_old, p_wrong = judged(beta)
    for _ in range(max_newton):
        grad = -(p_wrong @ signed) / n
        hess = (signed.T * (p_wrong * (1.0 - p_wrong))) @ signed / n
        grad[:d] += lam2 * beta[:d]
        hess[range(d), range(d)] += lam2
        hess[range(d + 1), range(d + 1)] += 1e-12
        z = _lasso_point(hess, grad - hess @ beta, lam1, beta)
        step_dir = z - beta
        decrease = grad @ step_dir + lam1 * (np.abs(z[:d]).sum() - np.abs(beta[:d]).sum())
        step = 1.0
        while step > 1e-10:
            cand = beta + step * step_dir
            f_new, p_new = judged(cand)
            if f_new <= f_old + 1e-4 * step * decrease + 1e-16:
                break
            step *= 0.5
        else:
            break
        done = abs(f_old - f_new) < tol and np.max(np.abs(step * step_dir)) < 1e-9
        beta, f_old, p_wrong = cand, f_new, p_new
        if done:
            break
    return beta


def _matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    # A feature with zero spread in the training rows has NULL z: it carries no signal.
    return pdf[features].astype(float).fillna(0.0).to_numpy()


def fit_grid(X: np.ndarray, y: np.ndarray, grid: list[dict]) -> dict[int, np.ndarray]:
    """Fit every distinct (alpha, rho) of ``grid`` once, warm-started along the grid."""
    distinct = sorted({(g["alpha"], l1_weight(g["penalty"], g["l1_ratio"])) for g in grid})
    fitted: dict[tuple[float, float], np.ndarray] = {}
    start = None
    for alpha, rho in distinct:
        start = fit_logistic(X, y, alpha, rho, start)
        fitted[(alpha, rho)] = start
    return {g["param_id"]: fitted[(g["alpha"], l1_weight(g["penalty"], g["l1_ratio"]))] for g in grid}


def rank_auc(score: np.ndarray, label: np.ndarray) -> float | None:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    pos = label == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    if n_pos == 0 or n_neg == 0:
        return None
    ranks = pd.Series(score).rank(method="average").to_numpy()
    return float((ranks[pos].sum() - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg))


def grid_rows(grid: DataFrame) -> list[dict]:
    """The (fixed, small) candidate table as plain parameters for the group fitters."""
    return [r.asDict() for r in grid.select("param_id", "penalty", "alpha", "l1_ratio").collect()]


FIT_COLUMNS = "param_id bigint, intercept double, coef array<double>, n_train bigint"
SCORE_SCHEMA = "asset string, param_id bigint, fold int, accuracy double, auc double, n_test bigint"


def fit_groups(scaled: DataFrame, grid: list[dict], keys: str, features: list[str] | None = None) -> DataFrame:
    """The keys, ``param_id``, ``intercept``, ``coef`` and ``n_train`` fitted on the ``train`` rows of each group.

    ``keys`` names the grouping columns with their types.
    """
    feats, schema = features or Z_FEATURES, f"{keys}, {FIT_COLUMNS}"
    names, columns = StructType.fromDDL(keys).names, StructType.fromDDL(schema).names

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"]
        if train.empty:
            return pd.DataFrame(columns=columns)
        X, y = _matrix(train, feats), train["label"].astype(float).to_numpy()
        betas = fit_grid(X, y, grid)
        return pd.DataFrame(
            {
                **{name: pdf[name].iloc[0] for name in names},
                "param_id": list(betas),
                "intercept": [float(b[-1]) for b in betas.values()],
                "coef": [[float(v) for v in b[:-1]] for b in betas.values()],
                "n_train": len(train),
            }
        )

    ship_by_value(__name__)
    return scaled.select(*names, "role", "label", *feats).groupBy(*names).applyInPandas(fit, schema)


def fit_per_asset(scaled: DataFrame, grid: list[dict], features: list[str] | None = None) -> DataFrame:
    """``(asset, param_id, intercept, coef, n_train)`` fitted on each asset's ``train`` rows."""
    return fit_groups(scaled, grid, "asset string", features)


def validate_folds(scaled_folds: DataFrame, grid: list[dict], features: list[str] | None = None) -> DataFrame:
    """Fit every candidate on each ``(asset, fold)``'s train rows and score its test rows."""
    feats = features or Z_FEATURES

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        if train.empty or test.empty:
            return pd.DataFrame(columns=["asset", "param_id", "fold", "accuracy", "auc", "n_test"])
        X, y = _matrix(train, feats), train["label"].astype(float).to_numpy()
        Xt, yt = _matrix(test, feats), test["label"].astype(int).to_numpy()
        betas = fit_grid(X, y, grid)
        rows = []
        for pid, b in betas.items():
            s = Xt @ b[:-1] + b[-1]
            pred = np.where(s > 0, 1, -1)
            rows.append((pid, float(np.mean(pred == yt)), rank_auc(s, yt)))
        out = pd.DataFrame(rows, columns=["param_id", "accuracy", "auc"])
        out.insert(0, "asset", pdf["asset"].iloc[0])
        out["fold"] = int(pdf["fold"].iloc[0])
        out["n_test"] = len(test)
        return out[["asset", "param_id", "fold", "accuracy", "auc", "n_test"]]

    ship_by_value(__name__)
    cols = ["asset", "fold", "role", "label", *feats]
    return scaled_folds.select(*cols).groupBy("asset", "fold").applyInPandas(score, SCORE_SCHEMA)


def linear_score(rows: DataFrame, coefs: DataFrame, features: Iterable[str] | None = None, *, keys: list[str] | None = None) -> DataFrame:
    """``w.z + b`` as ``margin`` for rows joined to the coefficients of each of their models by ``keys`` (default ``asset``)."""
    feats = list(features or Z_FEATURES)
    joined = rows.join(coefs.drop("n_train"), keys or ["asset"])
    dot = F.col("intercept")
    for k, f in enumerate(feats):
        dot = dot + F.coalesce(F.col(f), F.lit(0.0)) * F.col("coef")[k]
    return joined.withColumn("margin", dot)


def judge_rows(rows: DataFrame, coefs: DataFrame, features: Iterable[str] | None = None, *, keys: list[str]) -> DataFrame:
    """``rows`` once for each model of their group, with its ``param_id``, ``margin`` and ``place``.

    ``place`` is the average rank of the margin among the group's rows.  A group is ranked
    inside its task, so the repeated rows are neither sorted nor kept.
    """
    feats = list(features or Z_FEATURES)

    def judge(tests: pa.Table, fits: pa.Table) -> pa.Table:
        coef = np.array(fits.column("coef").to_pylist(), dtype=float).reshape(-1, len(feats))
        margin = np.tile(fits.column("intercept").to_numpy(), (tests.num_rows, 1))
        for k, name in enumerate(feats):
            margin = margin + np.outer(pc.fill_null(tests.column(name), 0.0).to_numpy(), coef[:, k])
        place = pd.DataFrame(margin).rank().to_numpy(dtype=float)
        ids = np.tile(fits.column("param_id").to_numpy(), tests.num_rows)
        models = pa.StructArray.from_arrays([pa.array(ids), pa.array(margin.ravel()), pa.array(place.ravel())], ["param_id", "margin", "place"])
        starts = np.arange(tests.num_rows + 1, dtype=np.int32) * len(coef)
        return tests.append_column("models", pa.ListArray.from_arrays(pa.array(starts, pa.int32()), models))

    ship_by_value(__name__)
    schema = StructType([*rows.schema, *StructType.fromDDL("models array<struct<param_id: bigint, margin: double, place: double>>")])
    fitted = coefs.select(*keys, "param_id", "intercept", "coef")
    judged = rows.groupBy(*keys).cogroup(fitted.groupBy(*keys)).applyInArrow(judge, schema)
    return judged.select(*rows.columns, F.inline("models"))
