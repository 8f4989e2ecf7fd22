"""Signal laws: causality, independence of contracts, the bounded position and the cross-contract fold."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendfold.operators.signals import cross_asset_trend, trend_signals


def _panel(spark, series: dict[str, list[float]], start=dt.date(2001, 1, 1)):
    rows = []
    for asset, values in series.items():
        day = start
        for v in values:
            while day.weekday() >= 5:
                day += dt.timedelta(days=1)
            rows.append((asset, day, v))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "asset string, date date, ret double")


def _walk(seed, n, drift=0.0008):
    rng = np.random.default_rng(seed)
    return [float(x) for x in rng.normal(drift, 0.01, n)]


def test_signals_are_causal_and_independent(spark):
    a, b = _walk(1, 420), _walk(2, 420, drift=-0.001)
    base = trend_signals(_panel(spark, {"A": a, "B": b})).toPandas().set_index(["asset", "date"]).sort_index()
    # Change A's returns after row 380 and drop B: rows of A up to 380 stay the same.
    a2 = a[:381] + [x * -3.0 for x in a[381:]]
    alone = trend_signals(_panel(spark, {"A": a2})).toPandas().set_index(["asset", "date"]).sort_index()
    first = base.loc["A"].iloc[:381]
    again = alone.loc["A"].iloc[:381]
    assert first["trend"].notna().sum() > 50  # the trend starts at observation row 313
    np.testing.assert_allclose(first["trend"].to_numpy(float), again["trend"].to_numpy(float), rtol=1e-9, equal_nan=True)
    assert base.loc["A"]["trend"].iloc[:313].isna().all()
    assert base.loc["A"]["trend"].iloc[313:].notna().all()
    pos = base["position"].dropna().abs()
    assert (pos <= 0.96385).all()
    assert (np.sign(base["position"].dropna()) == np.sign(base["trend"].dropna())).all()


def brute_fold(day_rows: dict[str, tuple[float, int] | None], assets: list[str]) -> dict[str, float | None]:
    m = n = 0.0
    out = {}
    for asset in sorted(assets):
        s, c = day_rows.get(asset) or (0.0, 0)
        if n + c == 0:
            if asset in day_rows:
                out[asset] = None
            continue
        m = (m * n + s) / (n + c)
        n = n + c + 1
        if asset in day_rows:
            out[asset] = m
    return out


def test_cross_asset_fold_matches_sequential_loop(spark):
    # Made-up normalised signals for five contracts on three days; None marks a missing y.
    assets = ["AA", "Ab", "B", "C", "D", "aa"]
    days = {
        dt.date(2020, 1, 1): {"AA": (None, None, None), "B": (0.5, None, 1.5), "D": (-1.0, -2.0, 0.0)},
        dt.date(2020, 1, 2): {"Ab": (0.2, 0.2, 0.2), "C": (None, None, None), "aa": (1.0, None, None)},
        dt.date(2020, 1, 3): {"AA": (None, None, None), "Ab": (None, None, None)},
    }
    rows = []
    for day, per in days.items():
        for asset, ys in per.items():
            rows.append((asset, day, *ys))
    ydf = spark.createDataFrame(rows, "asset string, date date, y_8_24 double, y_16_48 double, y_32_96 double")
    got = {(r["asset"], r["date"]): r["trend"] for r in cross_asset_trend(ydf, spark.createDataFrame([(a,) for a in assets], "asset string")).collect()}
    for day, per in days.items():
        summary = {a: (sum(v for v in ys if v is not None), sum(v is not None for v in ys)) for a, ys in per.items()}
        want = brute_fold(summary, assets)
        for asset, value in want.items():
            g = got[(asset, day)]
            if value is None:
                assert g is None
            else:
                assert g == pytest.approx(value, rel=1e-12)
