"""Risk metrics of daily return series: Sharpe, compound annual growth, volatility, drawdown, Sortino, Calmar.

:func:`performance_report` computes all six for many series at once: one
window pass per series key for the wealth curve and one ``groupBy(keys)``
aggregate.  A single series (no keys, such as the daily portfolio) has one row
per trading day, so its window is bounded by the calendar, not the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfold.functions.numeric import safe_div

DAYS_PER_YEAR = 252
REPORT_COLUMNS = [
    "sharpe_ratio",
    "annual_return",
    "annual_volatility",
    "max_drawdown",
    "sortino_ratio",
    "calmar_ratio",
    "n_days",
]


def _window(keys: list[str], order: str) -> Window:
    base = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return base.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_wealth(df: DataFrame, value: str, *, keys: list[str], order: str) -> DataFrame:
    """Add ``wealth`` (running product of ``1 + value``) and ``drawdown`` (``wealth / peak - 1``,
    the peak counting the starting wealth of 1)."""
    cum = _window(keys, order)
    wealth = F.product(F.lit(1.0) + F.col(value)).over(cum)
    out = df.withColumn("wealth", wealth)
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(cum))
    return out.withColumn("drawdown", F.col("wealth") / peak - F.lit(1.0))


def annual_return_expr(growth: Column, n: Column, periods: int = DAYS_PER_YEAR) -> Column:
    """``G^(periods / N) - 1``; NULL when ``N`` is 0 or ``G`` is negative; ``G = 0`` gives -1."""
    return F.when((n > 0) & (growth >= 0), F.pow(growth, F.lit(float(periods)) / n) - F.lit(1.0))


def performance_report(
    df: DataFrame,
    value: str,
    *,
    keys: list[str] | None = None,
    order: str = "date",
    periods: int = DAYS_PER_YEAR,
    count_all_rows: bool = False,
) -> DataFrame:
    """The six risk metrics and ``n_days`` per series, over the non-null rows of ``value``.

    With ``count_all_rows`` the ``N`` of the annual growth rate (and
    ``n_days``) counts every row of the series, NULL days included, as the
    original report did for days without any traded contract.
    """
    keys = keys or []
    rows = df if count_all_rows else df.where(F.col(value).isNotNull())
    rows = with_wealth(rows, value, keys=keys, order=order)
    r = F.col(value)
    agg = [
        F.count(r).alias("n"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("std"),
        F.product(F.lit(1.0) + r).alias("growth"),
        F.min("drawdown").alias("mdd"),
        F.avg(F.when(r < 0, r * r).when(r.isNotNull(), F.lit(0.0))).alias("down_sq"),
    ]
    grouped = rows.groupBy(*keys).agg(*agg) if keys else rows.agg(*agg)
    n_growth = F.col("n_rows") if count_all_rows else F.col("n")
    grouped = grouped.withColumn("n_growth", n_growth.cast("long"))
    sqrt_p = math.sqrt(periods)
    growth = F.when(F.col("n") > 0, F.col("growth"))
    annual_return = annual_return_expr(growth, F.col("n_growth"), periods)
    max_dd = F.least(F.coalesce(F.col("mdd"), F.lit(0.0)), F.lit(0.0))
    downside = F.sqrt(F.col("down_sq"))
    return grouped.select(
        *keys,
        F.when(F.col("n") >= 2, safe_div(F.col("mean"), F.col("std")) * sqrt_p).alias("sharpe_ratio"),
        annual_return.alias("annual_return"),
        F.when(F.col("n") >= 2, F.col("std") * sqrt_p).alias("annual_volatility"),
        F.when(F.col("n") > 0, max_dd).alias("max_drawdown"),
        F.when(F.col("n") > 0, safe_div(F.col("mean") * sqrt_p, downside)).alias("sortino_ratio"),
        safe_div(annual_return, F.abs(max_dd)).alias("calmar_ratio"),
        F.col("n_growth").alias("n_days"),
    )


def cumulative_returns(df: DataFrame, value: str, *, keys: list[str] | None = None, order: str = "date", out: str = "cum_ret") -> DataFrame:
    """``prod(1 + value) - 1`` up to each row; NULL values count as 0."""
    cum = _window(keys or [], order)
    return df.withColumn(out, F.product(F.lit(1.0) + F.coalesce(F.col(value), F.lit(0.0))).over(cum) - F.lit(1.0))
