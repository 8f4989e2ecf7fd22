"""Published tables against direct pandas calculations, on a small made-up feed with gaps."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from trendfold.operators import logistic
from trendfold.operators.features import FEATURES
from trendfold.plans import backtest_jobs, classifier_jobs, panel_jobs

YEAR = 252


@pytest.fixture(scope="module")
def series():
    """Daily returns by contract: one complete, one with missing days and an empty quarter, one very short."""
    rng = np.random.default_rng(21)
    days = pd.bdate_range("2001-01-01", periods=900)
    full = pd.Series(rng.normal(3e-4, 0.01, 900) + 0.002 * np.sin(np.arange(900) / 30), index=days)
    gaps = pd.Series(rng.normal(0, 0.02, 500), index=days[150:650]).drop(days[200:205]).drop(days[400:470])
    return {"FULL": full, "GAPS": gaps, "SHORT": pd.Series([0.01, -0.02], index=days[10:12])}


@pytest.fixture(scope="module")
def folder(spark, series, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed"))
    rows = [(a, str(d.date()), float(x), "s", 1, dt.datetime(2010, 1, 1)) for a, r in series.items() for d, x in r.items()]
    rows.append(("GAPS", "2001-11-20", None, "s", 2, dt.datetime(2010, 1, 2)))
    schema = "asset string, trade_date string, ret double, source string, batch_id long, loaded_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/return_feed.parquet")
    listed = [("FULL", "INDEX", "b"), ("GAPS", "INDEX", "B"), ("NONE", "COMDTY", "a"), ("SHORT", "COMDTY", None)]
    spark.createDataFrame(listed, "asset string, asset_class string, futures string").write.parquet(f"{path}/instruments.parquet")
    spark.read.parquet(f"{small_dir}/search_grid.parquet").write.parquet(f"{path}/search_grid.parquet")
    series["GAPS"].pop(pd.Timestamp("2001-11-20"))
    return path


def clock(r: pd.Series, series) -> pd.Series:
    days = pd.DatetimeIndex(sorted(set().union(*(x.index for x in series.values()))))
    return r.reindex(days[(days >= r.index[0]) & (days <= r.index[-1])])


def written_changes(r: pd.Series) -> pd.Series:
    index = (1 + r).cumprod()
    index.iloc[0] = 1.0
    return index.pct_change().dropna()


def check(table, column, wanted: dict[str, pd.Series], date="date"):
    """``column`` equals the wanted series of every contract, which has no further rows."""
    found = table.toPandas()
    assert set(found["asset"]) == set(wanted)
    for asset, values in wanted.items():
        own = found[found["asset"] == asset].sort_values(date)
        assert pd.to_datetime(own[date]).tolist() == values.index.tolist()
        np.testing.assert_allclose(own[column].astype(float), values.astype(float), rtol=1e-8, atol=1e-12, err_msg=f"{asset} {column}")


def test_calendar_and_carried_index(spark, folder, series):
    clocks = {a: clock(r, series) for a, r in series.items()}
    check(panel_jobs.align_calendar(spark, folder), "ret", clocks)
    index = {a: (1 + r).cumprod() for a, r in series.items()}
    check(panel_jobs.forward_fill(spark, folder), "price_index", {a: index[a].reindex(c.index).ffill() for a, c in clocks.items()})
    std = {a: c.ewm(span=60).std() for a, c in clocks.items()}
    check(panel_jobs.vol_normalized_index(spark, folder), "value", {a: index[a].reindex(c.index) / std[a] for a, c in clocks.items()})
    check(panel_jobs.last_rows(spark, folder, 100), "ret", {a: r.iloc[-100:] for a, r in series.items()})
    check(panel_jobs.last_rows(spark, folder, 100), "row_from_end", {a: pd.Series(range(min(100, len(r)), 0, -1), r.index[-100:]) for a, r in series.items()})


def test_summary(spark, folder, series):
    found = panel_jobs.skew_kurtosis(spark, folder).toPandas().set_index("asset")
    report = panel_jobs.asset_summary(spark, folder).toPandas()
    assert report["asset"].tolist() == ["SHORT", "GAPS", "FULL"]
    for asset, r in series.items():
        c, row = written_changes(r), report.set_index("asset").loc[asset]
        assert found.loc[asset].astype(float).tolist() == pytest.approx([c.skew(), c.kurt()], rel=1e-8, nan_ok=True)
        mean, std = c.mean() * YEAR, c.std() * math.sqrt(YEAR)
        exact = [mean, std, c.skew(), c.kurt(), mean / std]
        assert row[["mean", "std", "skew", "kurt", "sharpe_ratio"]].astype(float).tolist() == pytest.approx([round(x, 4) for x in exact], abs=1e-9, nan_ok=True)
        assert row["start"] == r.index[0].date()


def by_month(r: pd.Series):
    return r.groupby(r.index + pd.offsets.BMonthEnd(0))


def months(values: pd.Series) -> pd.Series:
    return values.reindex(pd.date_range(values.index[0], values.index[-1], freq="BME"))


def test_months(spark, folder, series):
    check(panel_jobs.month_end_last(spark, folder), "ret", {a: months(by_month(r).last()) for a, r in series.items()}, "month_end")
    vol = {a: r.ewm(com=60).std() * math.sqrt(261) for a, r in series.items()}
    panel = panel_jobs.monthly_index_vol(spark, folder)
    check(panel, "vol", {a: months(by_month(v).last()).ffill() for a, v in vol.items()}, "month_end")
    index = {}
    for asset, r in series.items():
        index[asset] = months(by_month((1 + r).cumprod()).last()).ffill()
        index[asset].iloc[0] = 1.0
    check(panel, "price_index", index, "month_end")
    found = panel_jobs.periodic_sharpe(spark, folder).toPandas().set_index("asset")
    for asset, r in series.items():
        monthly = by_month(1 + r).prod() - 1
        exact = [r.mean() / r.std() * math.sqrt(YEAR), monthly.mean() / monthly.std() * math.sqrt(12)]
        assert found.loc[asset].astype(float).tolist() == pytest.approx(exact, rel=1e-8, nan_ok=True)


def test_portfolio(spark, folder):
    strat = backtest_jobs.strategy_returns(spark, folder).toPandas().dropna()
    port = strat.groupby(pd.to_datetime(strat["date"]))["strat_ret"].agg(["mean", "count"])
    found = backtest_jobs.portfolio_returns(spark, folder).toPandas().sort_values("date")
    assert len(port) > 400 and pd.to_datetime(found["date"]).tolist() == port.index.tolist()
    np.testing.assert_allclose(found[["port_ret", "n_assets"]].astype(float), port, rtol=1e-9)
    wealth = (1 + port["mean"]).cumprod()
    curve = backtest_jobs.cumulative_returns(spark, folder).toPandas().sort_values("date")
    np.testing.assert_allclose(curve["cum_ret"], wealth - 1, rtol=1e-8, atol=1e-12)
    monthly = backtest_jobs.monthly_strategy(spark, folder).toPandas().sort_values("month_end")
    wanted = pd.DataFrame({"last": by_month(port["mean"]).last(), "whole": by_month(1 + port["mean"]).prod() - 1, "wealth": by_month(wealth).last()})
    assert pd.to_datetime(monthly["month_end"]).tolist() == wanted.index.tolist()
    np.testing.assert_allclose(monthly[["month_ret_last", "month_ret_compound", "wealth"]].astype(float), wanted, rtol=1e-8, atol=1e-12)


def test_labels(spark, folder):
    found = backtest_jobs.trend_label(spark, folder).toPandas()
    trend = backtest_jobs.trend_signals(spark, folder).toPandas().set_index(["asset", "date"])["trend"]
    own = found.set_index(["asset", "date"])
    assert len(own) == len(trend) and own["trend"].notna().sum() > 400
    np.testing.assert_allclose(own["trend"], trend.reindex(own.index), rtol=1e-9)
    label = own["trend"].map(lambda t: np.nan if math.isnan(t) else 1 if t > 0 else -1)
    np.testing.assert_array_equal(own["label"].astype(float), label)
    np.testing.assert_array_equal(own["label_as_written"], label.fillna(-1))


def test_validation_and_choice(spark, folder):
    rows = classifier_jobs.feature_table(spark, folder).toPandas().sort_values("date").reset_index(drop=True)
    assert set(rows["asset"]) == {"FULL"}
    train = rows.iloc[: len(rows) * 9 // 10]
    size, exact, scaled = len(train) // 9, {}, {}
    grid = [r.asDict() for r in classifier_jobs.logistic_candidates(classifier_jobs.inputs.search_grid(spark, folder)).collect()]
    for fold in range(8):
        start = len(train) - (8 - fold) * size
        past, test = train.iloc[:start], train.iloc[start : start + size]
        low, high = past[FEATURES].min(), past[FEATURES].max()
        scaled |= {(fold, d): v for d, v in zip(train["date"][: start + size], ((train[FEATURES] - low) / (high - low)).to_numpy())}
        mean, std = past[FEATURES].mean(), past[FEATURES].std(ddof=0)
        fits = logistic.fit_grid(((past[FEATURES] - mean) / std).to_numpy(), past["label"].to_numpy(float), grid)
        for param_id, beta in fits.items():
            margin = ((test[FEATURES] - mean) / std).to_numpy() @ beta[:-1] + beta[-1]
            exact[param_id, fold] = np.mean(np.where(margin > 0, 1, -1) == test["label"])

    found = classifier_jobs.minmax_scale(spark, folder).toPandas()
    assert len(found) == len(scaled)
    for r in found.itertuples():
        assert [r.m_1, r.m_21, r.m_63, r.m_126, r.m_252] == pytest.approx(scaled[r.fold, r.date].tolist(), abs=1e-9)

    scores = classifier_jobs.logistic_grid_search(spark, folder).toPandas()
    assert {(r.param_id, r.fold): r.accuracy for r in scores.itertuples()} == pytest.approx(exact, abs=1.01 / size)
    means = scores.groupby("param_id")["accuracy"].mean()
    pivot = classifier_jobs.grid_pivot(spark, folder).toPandas().set_index("l1_ratio")
    for ratio, row in pivot.iterrows():
        for alpha in (0.0011, 0.0012, 0.0013):
            ids = [g["param_id"] for g in grid if g["alpha"] == alpha and g["l1_ratio"] == ratio]
            assert len(ids) == 3 and row[f"alpha_{alpha:.4f}".replace(".", "_")] == pytest.approx(means[ids].mean())

    drawn = classifier_jobs.random_search(spark, folder).toPandas().sort_values("draw")
    assert drawn["draw"].tolist() == list(range(1, 11)) and drawn["best"].sum() == 1
    assert drawn.loc[drawn["best"], "mean_accuracy"].iloc[0] == pytest.approx(drawn["mean_accuracy"].max())
    assert drawn["alpha"].between(0.00006, 0.00206).all() and drawn["l1_ratio"].between(0, 1).all()


def test_selected_features_and_curves(spark, folder):
    (chosen,) = classifier_jobs.selected_features(spark, folder).collect()
    fits = {r.param_id: r.coef for r in classifier_jobs.logistic_fit(spark, folder).collect()}
    best = classifier_jobs.best_logistic_params(spark, folder).first().param_id
    assert (chosen.param_id, chosen.n_features, chosen.n_selected) == (best, 5, sum(abs(w) > 1e-6 for w in fits[best]))
    rule = backtest_jobs.strategy_returns(spark, folder).toPandas()
    model = classifier_jobs.model_strategy_returns(spark, folder).toPandas()
    both = rule.merge(model, on=["asset", "date"]).dropna().sort_values("date")
    curves = classifier_jobs.compare_strategies(spark, folder).toPandas().sort_values("date")
    assert curves["date"].tolist() == both["date"].tolist() and len(both) > 20
    np.testing.assert_allclose(curves["cum_rule"], (1 + both["strat_ret"]).cumprod() - 1, rtol=1e-8, atol=1e-12)
    np.testing.assert_allclose(curves["cum_model"], (1 + both["model_ret"]).cumprod() - 1, rtol=1e-8, atol=1e-12)
