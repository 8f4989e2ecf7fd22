"""Consistency of the backtest reports on the small tables."""

from __future__ import annotations

import pytest

from trendfold.operators.metrics import REPORT_COLUMNS
from trendfold.plans import backtest_jobs


def test_sweep_lag1_annual_equals_headline_report(spark, small_dir):
    sweep = {r["scenario"]: r for r in backtest_jobs.backtest_sweep(spark, small_dir).collect()}
    assert set(sweep) == {f"lag{lag}_{t}" for lag in (0, 1) for t in ("annual", "daily", "none")}
    head = backtest_jobs.portfolio_report(spark, small_dir).collect()[0]
    for col in REPORT_COLUMNS:
        a, b = sweep["lag1_annual"][col], head[col]
        assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9)
    assert head["max_drawdown"] <= 0.0
