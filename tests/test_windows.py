"""Window operators against direct NumPy evaluations of their definitions."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendfold.functions.dates import business_month_end, strict_iso_date
from trendfold.operators.windows import PLAIN_ROWS_CONF, Trailing, ewm_mean, ewm_std, price_index, rolling_std, rolling_sum, trailing

XS = [0.01, -0.02, None, 0.03, 0.01]


def _series(spark, values, asset="a"):
    rows = [(asset, i, None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "asset string, t int, x double")


def _column(df, name):
    return [r[name] for r in df.orderBy("t").select(name).collect()]


def brute_ewm(values, alpha):
    d = 1.0 - alpha
    means, stds = [], []
    for t in range(len(values)):
        w = w2 = s1 = s2 = 0.0
        seen = 0
        for i in range(t + 1):
            x = values[i]
            if x is None or (isinstance(x, float) and math.isnan(x)):
                continue
            u = d ** (t - i)
            w, w2, s1, s2, seen = w + u, w2 + u * u, s1 + u * x, s2 + u * x * x, seen + 1
        means.append(s1 / w if w else None)
        stds.append(math.sqrt(max(0.0, s2 * w - s1 * s1) / (w * w - w2)) if seen >= 2 else None)
    return means, stds


def test_ewm_small_case(spark):
    df = ewm_mean(_series(spark, XS), "x", keys=["asset"], order="t", alpha=0.5)
    df = ewm_std(df, "x", keys=["asset"], order="t", alpha=2.0 / (3 + 1))
    means, stds = _column(df, "ewm_mean"), _column(df, "ewm_std")
    assert means == pytest.approx([0.01, -0.01, -0.01, 0.0190909091, 0.0137037037], abs=1e-10)
    assert stds[0] is None
    assert stds[1:] == pytest.approx([0.0212132034, 0.0212132034, 0.0294174203, 0.0175899386], abs=1e-10)


def test_ewm_long_series_matches_definition(spark):
    rng = np.random.default_rng(7)
    n = 12_600  # longer than a single running sum of x * d^-i survives at alpha 1/8
    vals = list(rng.normal(0.0004, 0.01, n))
    for i in rng.choice(n, 300, replace=False):
        vals[i] = None
    df = _series(spark, vals)
    df = ewm_mean(df, "x", keys=["asset"], order="t", alpha=1 / 8, out="m8")
    df = ewm_mean(df, "x", keys=["asset"], order="t", alpha=1 / 96, out="m96")
    df = ewm_std(df, "x", keys=["asset"], order="t", alpha=2 / 61, out="s60")
    got = df.orderBy("t").toPandas()
    # Exact recurrences (the adjusted weights obey S_t = d S_(t-1) + x_t).
    for name, alpha in (("m8", 1 / 8), ("m96", 1 / 96)):
        d, s, w = 1 - alpha, 0.0, 0.0
        for t, x in enumerate(vals):
            s, w = d * s + (x or 0.0), d * w + (0.0 if x is None else 1.0)
            assert got[name][t] == pytest.approx(s / w, rel=1e-9, abs=1e-15)
    d = 1 - 2 / 61
    w = w2 = s1 = s2 = 0.0
    seen = 0
    for t, x in enumerate(vals):
        w, w2, s1, s2 = d * w, d * d * w2, d * s1, d * s2
        if x is not None:
            w, w2, s1, s2, seen = w + 1, w2 + 1, s1 + x, s2 + x * x, seen + 1
        if seen >= 2:
            want = math.sqrt(max(0.0, s2 * w - s1 * s1) / (w * w - w2))
            assert got["s60"][t] == pytest.approx(want, rel=1e-7)
        else:
            assert math.isnan(got["s60"][t]) or got["s60"][t] is None


def test_ewm_brute_force_with_nulls(spark):
    vals = [0.02, None, None, -0.01, 0.0, 0.05, None, 0.01, -0.03]
    df = ewm_mean(_series(spark, vals), "x", keys=["asset"], order="t", alpha=0.3)
    df = ewm_std(df, "x", keys=["asset"], order="t", alpha=0.3)
    means, stds = brute_ewm(vals, 0.3)
    assert _column(df, "ewm_mean") == pytest.approx(means, abs=1e-12)
    got = _column(df, "ewm_std")
    for g, w in zip(got, stds):
        assert (g is None and w is None) or g == pytest.approx(w, abs=1e-12)


def brute_rolling(values, n):
    out_std, out_sum = [], []
    for t in range(len(values)):
        win = values[max(0, t - n + 1): t + 1]
        ok = len(win) == n and all(v is not None for v in win)
        out_std.append(float(np.std(win, ddof=1)) if ok and n >= 2 else None)
        out_sum.append(float(np.sum(win)) if ok else None)
    return out_std, out_sum


def test_rolling_std_and_sum(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(0.0, 0.01, 700))
    for i in (5, 250, 251, 600):
        vals[i] = None
    vals[300:330] = [0.004] * 30  # a flat stretch: windows inside it have std exactly 0
    df = _series(spark, vals)
    for n in (2, 21, 63):
        df = rolling_std(df, "x", n, keys=["asset"], order="t")
    df = rolling_sum(df, "x", [21, 63], keys=["asset"], order="t")
    for n in (2, 21, 63):
        want_std, want_sum = brute_rolling(vals, n)
        got = _column(df, f"std_{n}")
        for g, w in zip(got, want_std):
            assert (g is None) == (w is None)
            if w is not None:
                assert g == pytest.approx(w, rel=1e-7, abs=1e-13)
                if w == 0.0:
                    assert g == 0.0
        if n > 2:
            for g, w in zip(_column(df, f"sum_{n}"), want_sum):
                assert (g is None) == (w is None)
                if w is not None:
                    assert g == pytest.approx(w, abs=1e-12)


def test_equal_consecutive_values_give_exact_zero(spark):
    vals = [0.5, 0.013, 0.013, 0.2, 0.2]
    df = rolling_std(_series(spark, vals), "x", 2, keys=["asset"], order="t")
    assert _column(df, "std_2") == [None, pytest.approx(0.487 / math.sqrt(2)), 0.0, pytest.approx(0.187 / math.sqrt(2)), 0.0]


def test_price_index_handles_total_loss(spark):
    df = price_index(_series(spark, [0.1, -1.0, 0.5, -1.5]), "x", keys=["asset"], order="t")
    assert _column(df, "price_index") == pytest.approx([1.1, 0.0, 0.0, -0.0])


def test_business_month_end(spark):
    days = [dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 2), dt.date(2020, 5, 1), dt.date(2021, 1, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", business_month_end("d").alias("m"))
    got = {r["d"]: r["m"] for r in df.collect()}
    assert got[dt.date(2020, 2, 28)] == dt.date(2020, 2, 28)
    assert got[dt.date(2020, 2, 29)] == dt.date(2020, 3, 31)
    assert got[dt.date(2020, 3, 2)] == dt.date(2020, 3, 31)
    assert got[dt.date(2020, 5, 1)] == dt.date(2020, 5, 29)
    assert got[dt.date(2021, 1, 31)] == dt.date(2021, 2, 26)


def test_strict_iso_date(spark):
    cases = {
        "2014-05-01": dt.date(2014, 5, 1),
        "2014-02-30": None,
        "2014-5-1": None,
        "2014/05/01": None,
        " 2014-05-01": None,
        "2014-05-01 ": None,
        "2014-05-01T00:00:00": None,
        "20140501": None,
        "n/a": None,
        "": None,
        "2016-02-29": dt.date(2016, 2, 29),
        "2015-02-29": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", strict_iso_date("s").alias("d"))
    assert {r["s"]: r["d"] for r in df.collect()} == cases
    nul = spark.createDataFrame([(None,)], "s string").select(strict_iso_date("s").alias("d")).collect()
    assert nul[0]["d"] is None


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([("a", 0, 0.01), ("a", 1, float("nan")), ("a", 2, 0.02)], "asset string, t int, x double")
    df = df.withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    out = ewm_mean(df, "x", keys=["asset"], order="t", alpha=0.5)
    assert _column(out, "ewm_mean") == pytest.approx([0.01, 0.01, (0.01 * 0.25 + 0.02) / 1.25])


def test_statistics_after_a_long_gap(spark):
    values = [0.01, -0.02, 0.03] + [None] * 1300 + [0.05, 0.05]
    got = _column(ewm_std(_series(spark, values), "x", keys=["asset"], order="t", alpha=2 / 61), "ewm_std")
    exact = [Fraction(x) if x is not None else None for x in values]
    decay = 1 - Fraction(2, 61)
    for end in (3 + 1300, 4 + 1300):
        pairs = [(decay ** (end - i), x) for i, x in enumerate(exact[: end + 1]) if x is not None]
        w, w2 = sum(u for u, _ in pairs), sum(u * u for u, _ in pairs)
        s1, s2 = sum(u * x for u, x in pairs), sum(u * x * x for u, x in pairs)
        assert got[end] == pytest.approx(math.sqrt((s2 * w - s1 * s1) / (w * w - w2)), rel=1e-9)
    assert got[1303] > 0.03
    equal = _column(ewm_std(_series(spark, [0.0123, None, 0.0123] + [None] * 900 + [0.0123]), "x", keys=["asset"], order="t", alpha=2 / 61), "ewm_std")
    assert equal[0] is None and set(equal[2:]) == {0.0}


def test_trailing_windows_share_steps(spark):
    rng = np.random.default_rng(11)
    values = [1e12, *rng.normal(0, 0.01, 400)]
    df = trailing(_series(spark, values), [Trailing("x", n, total=f"sum_{n}", std=f"std_{n}") for n in (1, 5, 126, 252)], keys=["asset"], order="t")
    for n in (1, 5, 126, 252):
        stds, sums = brute_rolling(values, n)
        for name, want in ((f"sum_{n}", sums), (f"std_{n}", stds)):
            for t, g in enumerate(_column(df, name)):
                assert (g is None) == (want[t] is None)
                # What is behind the first value is exact to the size of the others.
                assert g is None or g == pytest.approx(want[t], rel=1e-9, abs=1e-13)


def test_steps_keep_forty_years_of_a_contract_as_plain_rows(spark):
    for step in (
        lambda df: trailing(df, [Trailing("x", 2, std="std")], keys=["asset"], order="t"),
        lambda df: ewm_mean(df, "x", keys=["asset"], order="t", alpha=0.5),
        lambda df: ewm_std(df, "x", keys=["asset"], order="t", alpha=0.5),
    ):
        session = spark.newSession()
        step(_series(session, XS))
        assert int(session.conf.get(PLAIN_ROWS_CONF)) > 40 * 262
        chosen = spark.newSession()
        chosen.conf.set(PLAIN_ROWS_CONF, "100")
        step(_series(chosen, XS))
        assert chosen.conf.get(PLAIN_ROWS_CONF) == "100"
