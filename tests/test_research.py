"""Pooled models, forecasts and reports against direct calculations on small made-up tables."""

from __future__ import annotations

import datetime as dt
import glob
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendfold.operators import evaluation, least_squares, logistic, pooled_logistic
from trendfold.operators.features import FEATURES
from trendfold.operators.summary import report_order
from trendfold.plans import panel_jobs, research_jobs
from trendfold.sources import report_files

START = dt.date(2000, 1, 3)


def wide_lines(spark, folder, returns):
    """Write made-up return files, with one column for each contract, and the model grid beside them."""
    days = pd.bdate_range(START, periods=len(next(iter(returns.values()))))
    lines = [",".join(["Date", *returns])] + [",".join([str(d.date()), *(repr(float(r[i])) for r in returns.values())]) for i, d in enumerate(days)]
    rows = [(1, n, line) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_id long, line_no long, line string").write.parquet(f"{folder}/return_files.parquet")
    return [d.date() for d in days]


@pytest.fixture(scope="module")
def wide_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("wide"))
    rng = np.random.default_rng(4)
    drift = 0.002 * np.sin(np.arange(1100) / 40)
    wide_lines(spark, folder, {"B": drift + rng.normal(0, 0.01, 1100), "A": -drift + rng.normal(0, 0.008, 1100)})
    spark.read.parquet(f"{small_dir}/search_grid.parquet").write.parquet(f"{folder}/search_grid.parquet")
    return folder


def test_least_squares_over_partitions(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3)) + 50
    x[:, 2] = x[:, 0]
    y = 2 + x @ [1, -1, 3] + rng.normal(size=500)
    rows = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "x array<double>, y double").repartition(7)
    intercept, weights = least_squares.fit_linear(rows, 3)
    assert [intercept, *weights] == pytest.approx(np.linalg.lstsq(np.column_stack((np.ones(500), x)), y, rcond=None)[0].tolist(), rel=1e-8)
    intercept, weights = least_squares.fit_linear(rows.limit(0), 3)
    assert intercept == 0 and weights.tolist() == [0, 0, 0]


def test_pooled_curve_counts_all_pairs(spark):
    rng = np.random.default_rng(8)
    scores = np.concatenate((rng.integers(-20, 20, 300) / 10, [-0.0, 0.0]))
    labels = rng.choice([-1, 1], len(scores))
    rows = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "score double, label int")
    found = evaluation.pooled_roc_curve(rows.repartition(5)).toPandas().sort_values("threshold", ascending=False)
    up, down = scores[labels == 1], scores[labels == -1]
    pairs = np.mean((up[:, None] > down) + (up[:, None] == down) / 2)
    assert found["auc"].tolist() == pytest.approx([pairs] * len(set(scores.tolist())))
    assert found["tpr"].tolist() == pytest.approx([np.mean(up >= t) for t in found["threshold"]])
    assert found["fpr"].tolist() == pytest.approx([np.mean(down >= t) for t in found["threshold"]])
    one_class = evaluation.pooled_roc_curve(rows.where("label = 1")).first()
    assert one_class.auc is None and one_class.fpr is None and one_class.tpr is not None


def test_pooled_models_equal_the_local_solver(spark, wide_dir):
    found = research_jobs.pooled_model_backtest(spark, wide_dir).toPandas()
    frame = research_jobs.inputs.strategy_frame(panel_jobs.load_wide_returns(spark, wide_dir))
    rows = research_jobs.features.feature_table(frame).toPandas()
    days = sorted(set(rows["date"]))
    size = len(days) // 9
    checked = 0
    for fold in range(8):
        first, last = days[len(days) - (8 - fold) * size], days[len(days) - (7 - fold) * size - 1]
        train, test = rows[rows["date"] < first], rows[(rows["date"] >= first) & (rows["date"] <= last)]
        own = found[found["fold"] == fold].merge(test, on=["asset", "date"])
        assert len(own) == len(test) == (found["fold"] == fold).sum()
        if train["label"].nunique() < 2:
            assert own["score"].isna().all()
            continue
        mean, std = train[FEATURES].mean(), train[FEATURES].std(ddof=0)
        beta = logistic.fit_logistic(((train[FEATURES] - mean) / std).to_numpy(), train["label"].to_numpy(float), research_jobs.POOLED_ALPHA, 0.0)
        exact = 1 / (1 + np.exp(-(((own[FEATURES] - mean) / std).to_numpy() @ beta[:-1] + beta[-1])))
        assert own["score"].to_numpy(float) == pytest.approx(exact, abs=1e-7)
        checked += 1
    assert checked >= 6


def test_fits_reach_the_least_loss(spark, wide_dir):
    rows = spark.createDataFrame(
        [(START + dt.timedelta(days=i), 1 if i % 3 else -1, math.sin(i) + i % 3, 5.0) for i in range(200)], "date date, label int, a double, b double"
    )
    (fit,) = pooled_logistic.fit_pooled(rows, ["a", "b"], [START + dt.timedelta(days=150)], 0.01)
    x = np.array([math.sin(i) + i % 3 for i in range(150)])
    y = np.array([1.0 if i % 3 else -1.0 for i in range(150)])
    exact = logistic.fit_logistic(((x - x.mean()) / x.std())[:, None], y, 0.01, 0.0)
    assert [fit["coef"][0], fit["intercept"]] == pytest.approx(exact.tolist(), abs=1e-7) and fit["coef"][1] == 0


def test_trading_as_written(spark, wide_dir):
    found = research_jobs.model_backtest_as_written(spark, wide_dir).toPandas().sort_values(["asset", "date"])
    assert set(found["asset"]) == {"A", "B"}
    for _, own in found.groupby("asset"):
        sigma = own["ret"].ewm(span=60).std()
        traded = own["ret"] * own["score"] * 0.15 / sigma
        assert own["sigma"].to_numpy() == pytest.approx(sigma.to_numpy(), rel=1e-9, nan_ok=True)
        assert own["model_ret"].to_numpy() == pytest.approx(traded.to_numpy(), rel=1e-9, nan_ok=True)
        assert own["cum_ret"].to_numpy() == pytest.approx(((1 + traded.fillna(0)).cumprod() - 1).to_numpy(), rel=1e-9, abs=1e-12)
        assert own["score"].between(0, 1).all() and own["model_ret"].isna().sum() == 1


def test_choice_by_own_score(spark, wide_dir):
    # A score that counts the rows is the same for all candidates, so the first one is chosen.
    found = research_jobs.model_choice(spark, wide_dir, {"rows": F.count(F.lit(1)).cast("double")}).toPandas()
    assert len(found) == 8 and set(found["score_name"]) == {"accuracy", "auc", "profit", "rows"}
    assert (found[found["score_name"] == "rows"]["param_id"] == 1).all()
    assert found[found["score_name"] != "profit"]["cv_value"].between(0.5, 1000).all()


def test_forecasts_follow_a_planted_trend(spark, tmp_path):
    # Each made-up signal is 0.9 times the last one and a tenth of that of two days before.
    rng, rows, feed = np.random.default_rng(6), [], []
    for asset in ("A", "B"):
        x = [0.1, 0.2]
        for _ in range(398):
            x.append(0.9 * x[-1] - 0.1 * x[-2] + rng.normal(0, 0.05))
        days = [START + dt.timedelta(days=i) for i in range(400)]
        rows += [(asset, str(d), "train" if i < 280 else "test", v) for i, (d, v) in enumerate(zip(days, x))]
        feed += [(asset, str(d), float(rng.normal(0, 0.01)), "s", 1, dt.datetime(2020, 1, 1)) for d in days]
    spark.createDataFrame(rows, "asset string, signal_date string, split string, x_t double").write.parquet(f"{tmp_path}/signal_sets.parquet")
    schema = "asset string, trade_date string, ret double, source string, batch_id long, loaded_at timestamp_ntz"
    spark.createDataFrame(feed, schema).write.parquet(f"{tmp_path}/return_feed.parquet")
    found = research_jobs.signal_forecast(spark, str(tmp_path)).toPandas()
    assert len(found) == 2 * (120 - 63)
    errors = (found["forecast"] - found["actual"]).std()
    assert errors < 0.07 and errors < 0.8 * found["actual"].std()
    returns = pd.Series({(a, d): r for a, d, r, *_ in feed})
    sigma = pd.concat({a: returns[a].ewm(span=60).std().shift() for a in ("A", "B")}) * math.sqrt(252)
    keys = list(zip(found["asset"], found["date"].astype(str)))
    exact = returns[keys].to_numpy() * found["forecast"].to_numpy() * 0.15 / sigma[keys].to_numpy()
    assert found["forecast_ret"].to_numpy() == pytest.approx(exact, rel=1e-9)


def test_report_file_for_people(spark, tmp_path):
    rows = [
        ("b", dt.date(2001, 2, 3), 0.034, 12.0, -0.0, None, float("nan"), "X", 'Oil, "light"'),
        ("a", None, -0.00001, 123456.5, 1.25, 0.1, -3.0, "X", "€ two  spaces "),
        ("c", dt.date(1999, 12, 31), 1e15, 0.0001, 0.1234, 0.12, 100.0, "W", None),
    ]
    schema = "asset string, start date, mean double, std double, skew double, kurt double, sharpe_ratio double, asset_class string, futures string"
    records = report_files.summary_records(spark.createDataFrame(rows, schema), report_order())
    report_files.write_text_file(records, str(tmp_path / "report"))
    (file,) = glob.glob(str(tmp_path / "report" / "part-*"))
    with open(file, "rb") as f:
        assert f.read().decode() == (
            ",Start,Mean,Std,Skew,Kurt,Sharpe Ratio,ASSET_CLASS,FUTURES\n"
            "2,1999-12-31,1000000000000000.0,0.0001,0.1234,0.12,100.0,W,\n"
            '1,2001-02-03,0.034,12.0,0.0,,,X,"Oil, ""light"""\n'
            "0,,0.0,123456.5,1.25,0.1,-3.0,X,€ two  spaces \n"
        )


def test_report_lists_every_summary_row(spark, small_dir):
    records = panel_jobs.write_report(spark, small_dir).collect()
    assert [r.line_no for r in records] == list(range(1, panel_jobs.asset_summary(spark, small_dir).count() + 2))
