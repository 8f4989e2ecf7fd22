"""The classifier path and the strategy on complete made-up series, against direct pandas and NumPy values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendfold.operators import features, logistic, portfolio, validation
from trendfold.operators.signals import signal_frame
from trendfold.plans import classifier_jobs
from trendfold.sources.dimension_tables import SEARCH_GRID_SCHEMA

DAYS = 900
PAIRS = ((8, 24), (16, 48), (32, 96))
CANDIDATE = {"param_id": 1, "penalty": "l2", "alpha": 0.01, "l1_ratio": None}


@pytest.fixture(scope="module")
def series():
    """Made-up daily returns of two contracts without missing days."""
    rng = np.random.default_rng(17)
    days = pd.bdate_range("2001-01-01", periods=DAYS)
    return {asset: pd.Series(rng.normal(drift, 0.01, DAYS), index=days) for asset, drift in (("UP1", 4e-4), ("DN1", -4e-4))}


@pytest.fixture(scope="module")
def frame(spark, series):
    rows = [(asset, day.date(), float(x)) for asset, r in series.items() for day, x in r.items()]
    panel = spark.createDataFrame(rows, "asset string, date date, ret double")
    return portfolio.with_trading_vol(signal_frame(panel))


def expected_signals(r: pd.Series) -> pd.DataFrame:
    price = (1 + r).cumprod()
    out = pd.DataFrame({"ret": r})
    for fast, slow in PAIRS:
        gap = price.ewm(alpha=1 / fast).mean() - price.ewm(alpha=1 / slow).mean()
        q = gap / price.rolling(63).std()
        out[f"macd_{fast}_{slow}"], out[f"y_{fast}_{slow}"] = gap, q / q.rolling(252).std()
    out["trend"] = out[[f"y_{a}_{b}" for a, b in PAIRS]].mean(axis=1)
    out["position"] = out["trend"] * np.exp(-out["trend"] ** 2 / 4) / 0.89
    out["sigma_daily"] = r.ewm(span=60).std()
    return out


def expected_features(r: pd.Series) -> pd.DataFrame:
    out = pd.DataFrame({"ret": r, "nr_1": r / r.rolling(2).std()})
    for n in (21, 63, 126, 252):
        out[f"nr_{n}"] = r.rolling(n).sum() / (r.rolling(n).std() * math.sqrt(n))
    tomorrow = expected_signals(r)["trend"].shift(-1)
    out["label"] = np.sign(tomorrow).where(tomorrow.notna())
    return out.dropna()


def of_asset(table: pd.DataFrame, asset: str) -> pd.DataFrame:
    rows = table[table["asset"] == asset].sort_values("date")
    return rows.set_index(pd.DatetimeIndex(rows["date"]))


def test_signals_and_strategy_returns(frame, series):
    found = portfolio.strategy_returns(frame).toPandas()
    for asset, r in series.items():
        got, want = of_asset(found, asset), expected_signals(r)
        want["strat_ret"] = r * want["position"].shift(1) * 0.15 / (want["sigma_daily"].shift(1) * math.sqrt(252))
        for name in want.columns:
            np.testing.assert_allclose(got[name].astype(float), want[name], rtol=1e-6, atol=1e-10, err_msg=name)


@pytest.fixture(scope="module")
def feature_rows(spark, frame, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features") / "table")
    features.feature_table(frame).write.parquet(path)
    return spark.read.parquet(path)


def test_features_and_next_day_labels(feature_rows, series):
    found = feature_rows.toPandas()
    for asset, r in series.items():
        got, want = of_asset(found, asset), expected_features(r)
        assert list(got.index) == list(want.index)
        for name in want.columns:
            np.testing.assert_allclose(got[name].astype(float), want[name], rtol=1e-6, atol=1e-9, err_msg=name)


def test_folds_train_on_earlier_rows_and_scale_by_them(feature_rows, series):
    train = validation.chronological_split(feature_rows).where("split = 'train'").drop("pos", "n", "split")
    found = validation.fold_scale(validation.walk_forward_folds(train)).toPandas()
    for asset, r in series.items():
        want = expected_features(r)
        want = want.iloc[: len(want) * 9 // 10]
        block = len(want) // 9
        for fold in range(8):
            start = len(want) - (8 - fold) * block
            got = of_asset(found[found["fold"] == fold], asset)
            assert list(got["role"]) == ["train"] * start + ["test"] * block
            past = want["nr_63"].iloc[:start]
            scaled = (want["nr_63"].iloc[: start + block] - past.mean()) / past.std(ddof=0)
            np.testing.assert_allclose(got["z_63"].astype(float), scaled, rtol=1e-6, atol=1e-8)


def test_fit_scores_and_trades_held_out_days(frame, feature_rows, series):
    split = validation.chronological_split(feature_rows).withColumn("role", F.col("split"))
    scaled = validation.fold_scale(split, group=["asset"])
    fits = logistic.fit_per_asset(scaled, [CANDIDATE])
    margins = logistic.linear_score(scaled, fits)
    scored = margins.withColumn("score", 1 / (1 + F.exp(-F.col("margin"))))
    table = scored.toPandas()
    traded = classifier_jobs.model_returns(frame, scored.where("role = 'test'")).toPandas()
    for asset, r in series.items():
        rows = of_asset(table, asset)
        train, test = rows[rows["role"] == "train"], rows[rows["role"] == "test"]
        assert len(train) == len(rows) * 9 // 10
        # At the optimum the penalised loss has no slope, neither in the weights nor in the intercept.
        x, y = train[logistic.Z_FEATURES].to_numpy(float), train["label"].to_numpy(float)
        coef, intercept = np.array(train["coef"].iloc[0]), train["intercept"].iloc[0]
        wrong = 1 / (1 + np.exp(y * (x @ coef + intercept)))
        np.testing.assert_allclose(CANDIDATE["alpha"] * coef - x.T @ (y * wrong) / len(y), 0, atol=1e-7)
        assert abs((y * wrong).mean()) < 1e-7
        np.testing.assert_allclose(test["margin"], test[logistic.Z_FEATURES].to_numpy(float) @ coef + intercept, rtol=1e-9)

        position = (2 * test["score"] - 1).reindex(r.index).shift(1)
        sigma = r.ewm(span=60).std().shift(1) * math.sqrt(252)
        want = (r * position * 0.15 / sigma).reindex(test.index)
        np.testing.assert_allclose(of_asset(traded, asset)["model_ret"].astype(float), want, rtol=1e-6)
        assert want.isna().sum() == 1


def test_few_rows_of_many_fits_are_dealt_over_tasks(spark, series, tmp_path):
    settings = {"penalty": "l2", "alpha": 0.01}
    spark.createDataFrame([(1, "logistic", settings)], SEARCH_GRID_SCHEMA).write.parquet(str(tmp_path / "search_grid.parquet"))
    rows = [(asset, day.date(), float(x)) for asset, r in series.items() for day, x in r.items()]
    study = classifier_jobs.Study(spark, str(tmp_path), spark.createDataFrame(rows, "asset string, date date, ret double"))
    assert study.scaled.rdd.getNumPartitions() == len(series)
    assert {(r.asset, r.fold) for r in study.scores.collect()} == {(asset, fold) for asset in series for fold in range(8)}


def test_equal_mean_accuracies_are_ties_whatever_the_order_of_folds(spark):
    # Added in these orders, the same three numbers give sums that differ in the last digit.
    accuracies = {1: (0.3, 0.2, 0.1), 2: (0.1, 0.2, 0.3)}
    rows = [("A", k, fold, x, 0.5) for k, values in accuracies.items() for fold, x in enumerate(values)]
    scores = spark.createDataFrame(rows, "asset string, param_id long, fold int, accuracy double, auc double").coalesce(1)
    candidates = spark.createDataFrame([(1, "l1", 0.1, 0.5), (2, "l2", 0.1, 0.5)], "param_id long, penalty string, alpha double, l1_ratio double")
    assert [r.param_id for r in classifier_jobs.best_candidates(scores, candidates).collect()] == [1]
