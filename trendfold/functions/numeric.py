"""Numeric expressions with explicit NULL rules.

Spark's ANSI mode raises on division by zero where a pandas pipeline would
produce infinities; every division on data therefore goes through
:func:`safe_div`, which yields NULL for a zero or NULL divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the bounded position map x * exp(-x^2 / 4) / 0.89 (peak 0.9638 at |x| = sqrt(2)).
POSITION_SCALE = 0.89


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN counts as missing: map it to NULL so comparisons and aggregates skip it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when either side is NULL or ``den`` is 0."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n / d)


def position_from_trend(trend: str | Column) -> Column:
    """Bounded position ``y * exp(-y^2 / 4) / 0.89``; NULL when the trend is NULL."""
    y = _col(trend)
    return y * F.exp(-(y * y) / F.lit(4.0)) / F.lit(POSITION_SCALE)


def sample_skewness(n: Column, g1: Column, m2: Column) -> Column:
    """Bias-corrected skewness ``g1 * sqrt(n (n - 1)) / (n - 2)`` from the population skewness ``g1``.

    NULL unless ``n >= 3`` and the population variance ``m2`` is positive.
    """
    return F.when((n >= 3) & (m2 > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def sample_kurtosis(n: Column, g2: Column, m2: Column) -> Column:
    """Bias-corrected excess kurtosis ``((n + 1) g2 + 6)(n - 1) / ((n - 2)(n - 3))``.

    ``g2`` is the population excess kurtosis; NULL unless ``n >= 4`` and ``m2 > 0``.
    """
    return F.when(
        (n >= 4) & (m2 > 0),
        ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )
