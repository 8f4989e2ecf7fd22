"""Volatility-scaled strategy returns and equal-weight portfolios.

The strategy trades each contract on its calendar clock: the day-t return is
multiplied by a position and a volatility target taken either from day t
(``lag=0``, as originally written) or from the previous calendar-clock row
(``lag=1``, causal).  Volatility is the exponentially weighted std of returns
with span 60, annualised with sqrt(252) (``target='annual'``) or left daily
(``target='daily'``, the original arithmetic); ``target='none'`` trades the
raw position.

The portfolio is an equal-weight mean across contracts per date: a
``groupBy('date')`` whose partial aggregation runs before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfold.functions.dates import business_month_end
from trendfold.functions.numeric import safe_div
from trendfold.operators.windows import ewm_std, ordered, resolve_alpha

KEYS = ["asset"]
TARGET_VOL = 0.15
VOL_SPAN = 60
DAYS_PER_YEAR = 252


def with_trading_vol(clock: DataFrame, *, out: str = "sigma_daily") -> DataFrame:
    """Add the daily exponential volatility of ``ret`` (span 60) on the calendar clock."""
    return ewm_std(clock, "ret", keys=KEYS, order="date", alpha=resolve_alpha(span=VOL_SPAN), out=out)


def scaled_return(
    ret: Column,
    position: Column,
    sigma_daily: Column,
    *,
    target: str = "annual",
    target_vol: float = TARGET_VOL,
) -> Column:
    """``ret * position * target_vol / sigma`` for the chosen volatility target."""
    if target == "none":
        return ret * position
    if target == "annual":
        sigma = sigma_daily * F.lit(math.sqrt(DAYS_PER_YEAR))
    elif target == "daily":
        sigma = sigma_daily
    else:
        raise ValueError(f"unknown target {target!r}")
    return ret * position * safe_div(F.lit(target_vol), sigma)


def strategy_returns(
    frame: DataFrame,
    *,
    position: str = "position",
    sigma: str = "sigma_daily",
    lag: int = 1,
    target: str = "annual",
    out: str = "strat_ret",
) -> DataFrame:
    """Per calendar-clock row, the scaled return of trading ``position`` (lagged by ``lag`` rows).

    ``frame`` is a calendar-clock frame with ``ret``, ``position`` (NULL on
    rows without one) and ``sigma_daily``.
    """
    w = ordered(KEYS, "date")
    pos = F.col(position) if lag == 0 else F.lag(position, lag).over(w)
    sig = F.col(sigma) if lag == 0 else F.lag(sigma, lag).over(w)
    return frame.withColumn(out, scaled_return(F.col("ret"), pos, sig, target=target))


def portfolio_returns(strat: DataFrame, *, value: str = "strat_ret", keys: list[str] | None = None) -> DataFrame:
    """Equal-weight mean of non-null ``value`` per date (and per extra keys), dates with at least one."""
    group = [*(keys or []), "date"]
    return (
        strat.where(F.col(value).isNotNull())
        .groupBy(*group)
        .agg(F.avg(value).alias("port_ret"), F.count(value).alias("n_assets"))
    )


def monthly_strategy(port: DataFrame) -> DataFrame:
    """Business-month series of a daily portfolio: month-end daily return, compounded month return, wealth.

    Months without portfolio dates repeat the previous month's last return and
    wealth and have a NULL compounded return.  One series, one row per month.
    """
    cum = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    daily = port.withColumn("wealth", F.product(F.lit(1.0) + F.col("port_ret")).over(cum)).withColumn(
        "month_end", business_month_end("date")
    )
    months = daily.groupBy("month_end").agg(
        F.max_by("port_ret", "date").alias("last_ret"),
        (F.product(F.lit(1.0) + F.col("port_ret")) - F.lit(1.0)).alias("month_ret_compound"),
        F.max_by("wealth", "date").alias("last_wealth"),
    )
    bounds = months.agg(F.min("month_end").alias("first_month"), F.max("month_end").alias("last_month"))
    spine = bounds.select(
        F.explode(
            F.sequence(F.trunc("first_month", "month"), F.trunc("last_month", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("m")
    ).select(business_month_end("m").alias("month_end"))
    mcum = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spine.join(months, "month_end", "left")
        .select(
            "month_end",
            F.last("last_ret", ignorenulls=True).over(mcum).alias("month_ret_last"),
            "month_ret_compound",
            F.last("last_wealth", ignorenulls=True).over(mcum).alias("wealth"),
        )
    )
