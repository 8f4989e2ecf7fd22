"""Wide export and import, gaps and flat series in exponential windows, trading costs and benchmarks."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from trendfold.operators import joins, windows
from trendfold.plans import backtest_jobs, panel_jobs
from trendfold.sources import wide_files


def series(spark, values, asset="A"):
    start = dt.date(2000, 1, 1)
    rows = [(asset, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "asset string, date date, ret double")


def test_wide_panel_keeps_codes_that_differ_only_in_case(spark, tmp_path):
    panel = series(spark, [0.1, 0.2], "Ab1").union(series(spark, [0.3], "ab1")).union(series(spark, [0.4], "date"))
    joins.wide_panel(panel).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide")).orderBy("date").toPandas()
    assert list(wide.columns) == ["date", "Ab1", "ab1_2", "date_2"]
    assert wide["Ab1"].tolist() == [0.1, 0.2] and wide["ab1_2"][0] == 0.3 and wide["date_2"][0] == 0.4


def test_exponential_windows_repeat_over_long_gaps(spark):
    values = [0.01, -0.02, 0.03] + [None] * 1300
    args = dict(keys=["asset"], order="date", alpha=0.125)
    out = windows.ewm_std(windows.ewm_mean(series(spark, values), "ret", **args), "ret", **args).orderBy("date").toPandas()
    expected = pd.Series(values, dtype=float).ewm(alpha=0.125)
    assert out["ewm_mean"].iloc[-1] == pytest.approx(expected.mean().iloc[2], rel=1e-12)
    assert out["ewm_std"].iloc[-1] == pytest.approx(expected.std().iloc[2], rel=1e-9)


def test_equal_returns_have_exactly_no_volatility(spark):
    out = windows.ewm_std(series(spark, [0.0123] * 8), "ret", keys=["asset"], order="date", alpha=2 / 61).toPandas()
    assert out.sort_values("date")["ewm_std"].iloc[1:].tolist() == [0.0] * 7


def test_rolling_sums_forget_an_extreme_value(spark):
    out = windows.rolling_sum(series(spark, [1e12] + [0.01] * 30), "ret", [21], keys=["asset"], order="date")
    assert out.orderBy("date").toPandas()["sum_21"].iloc[-1] == pytest.approx(0.21, rel=1e-12)


def test_an_empty_selection_selects_nothing(spark, small_dir):
    assert panel_jobs.select_assets(spark, small_dir, []).isEmpty()


def test_wide_files_are_checked_and_the_latest_line_wins(spark):
    # Made-up file: a repeated line, a bad date, a short line and a correction in a later file.
    lines = [
        (1, 1, "Date,A,a"), (1, 2, "2020-01-02,0.1,"), (1, 2, "2020-01-02,0.1,"), (1, 3, "2020-02-30,1,1"),
        (1, 4, "2020-01-03,0.2"), (1, 5, "2020-01-06,NaN,1e999"), (2, 7, "Date,a"), (2, 8, "2020-01-02,-.5"),
    ]
    parsed = wide_files.parsed_lines(spark.createDataFrame(lines, "file_id long, line_no long, line string"))
    found = {(r.asset, str(r.date)): r.ret for r in wide_files.long_returns(parsed).collect()}
    assert found == {("A", "2020-01-02"): 0.1, ("a", "2020-01-02"): -0.5, ("A", "2020-01-06"): None, ("a", "2020-01-06"): None}
    assert {(r.line_no, r.reason) for r in wide_files.rejected_lines(parsed).collect()} == {(3, "bad_date"), (4, "field_count")}


def test_reports_without_costs_and_of_the_trend_equal_the_headline(spark, small_dir):
    headline = backtest_jobs.portfolio_report(spark, small_dir).first()
    free = backtest_jobs.cost_report(spark, small_dir).where("cost_bps = 0").first()
    trend = backtest_jobs.benchmark_report(spark, small_dir).where("strategy = 'trend'").first()
    for name in headline.asDict():
        assert free[name] == pytest.approx(headline[name], rel=1e-9) and trend[name] == pytest.approx(headline[name], rel=1e-9)
