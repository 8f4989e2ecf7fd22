"""Per-asset summaries: annualised moments of index changes, bias-corrected shape, the asset overview,
and the business-month panels.

Every summary is one ``groupBy('asset')`` over window columns computed on the
asset's own partition, so the whole overview costs one shuffle by asset plus a
small join with the contract dimension.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfold.functions.dates import business_month_end
from trendfold.functions.numeric import safe_div, sample_kurtosis, sample_skewness
from trendfold.operators.clocks import drop_missing, series_start
from trendfold.operators.signals import with_observation_index
from trendfold.operators.windows import ewm_std, ordered, pct_change

KEYS = ["asset"]
DAYS_PER_YEAR = 252
# Days per year used to annualise the exponential volatility of the monthly panel.
VOL_DAYS_PER_YEAR = 261
# Centre of mass of that exponential volatility (alpha = 1 / 61).
VOL_COM = 60


def index_changes(panel: DataFrame) -> DataFrame:
    """Observation-clock rows with the as-written index and its day-over-day ``change``."""
    obs = with_observation_index(drop_missing(panel))
    return pct_change(obs, "price_index_as_written", keys=KEYS, order="date")


def annual_moments(panel: DataFrame) -> DataFrame:
    """Annualised mean, volatility and Sharpe ratio of the index changes, per asset."""
    c = F.col("change")
    return (
        index_changes(panel)
        .groupBy("asset")
        .agg(
            (F.avg(c) * DAYS_PER_YEAR).alias("mean"),
            (F.stddev_samp(c) * math.sqrt(DAYS_PER_YEAR)).alias("std"),
            F.count(c).alias("n_changes"),
        )
        .withColumn("sharpe_ratio", safe_div(F.col("mean"), F.col("std")))
        .select("asset", "mean", "std", "sharpe_ratio", "n_changes")
    )


def skew_kurtosis(panel: DataFrame) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of the index changes, per asset."""
    c = F.col("change")
    moments = index_changes(panel).groupBy("asset").agg(
        F.count(c).cast("double").alias("n"),
        F.var_pop(c).alias("m2"),
        F.skewness(c).alias("g1"),
        F.kurtosis(c).alias("g2"),
    )
    n, m2 = F.col("n"), F.col("m2")
    return moments.select(
        "asset",
        sample_skewness(n, F.col("g1"), m2).alias("skew"),
        sample_kurtosis(n, F.col("g2"), m2).alias("kurt"),
    )


def asset_summary(panel: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rounded overview of every listed contract with a return, sorted by class and description.

    ``sharpe_ratio`` is taken before rounding.  Rounding is half to even.
    Ordering is binary (code point): ``EURO`` sorts before ``Euro``.
    """
    c = F.col("change")
    stats = index_changes(panel).groupBy("asset").agg(
        (F.avg(c) * DAYS_PER_YEAR).alias("mean"),
        (F.stddev_samp(c) * math.sqrt(DAYS_PER_YEAR)).alias("std"),
        F.count(c).cast("double").alias("n"),
        F.var_pop(c).alias("m2"),
        F.skewness(c).alias("g1"),
        F.kurtosis(c).alias("g2"),
    )
    n, m2 = F.col("n"), F.col("m2")
    stats = stats.select(
        "asset",
        "mean",
        "std",
        sample_skewness(n, F.col("g1"), m2).alias("skew"),
        sample_kurtosis(n, F.col("g2"), m2).alias("kurt"),
        safe_div(F.col("mean"), F.col("std")).alias("sharpe_ratio"),
    )
    starts = series_start(panel).withColumnRenamed("start_date", "start")
    rounded = [F.bround(x, 4).alias(x) for x in ("mean", "std", "skew", "kurt", "sharpe_ratio")]
    return (
        stats.join(starts, "asset")
        .join(instruments.select("asset", "asset_class", "futures"), "asset")
        .select("asset", "start", *rounded, "asset_class", "futures")
        .transform(in_report_order)
    )


def report_order() -> list[Column]:
    """By class, description and contract."""
    return [F.col("asset_class").asc_nulls_last(), F.col("futures").asc_nulls_last(), F.col("asset")]


def in_report_order(table: DataFrame) -> DataFrame:
    """Sort a summary by class, description and contract."""
    return table.orderBy(*report_order())


# --------------------------------------------------------------------------- business months


def month_spine(bounds: DataFrame) -> DataFrame:
    """Every business-month label from ``first_month`` to ``last_month`` per key row.

    ``bounds`` holds the key columns plus ``first_month`` and ``last_month``
    (business-month labels).  Labels are generated from calendar months, so a
    spine is as long as the asset's history in months.
    """
    keys = [c for c in bounds.columns if c not in ("first_month", "last_month")]
    months = F.sequence(F.trunc("first_month", "month"), F.trunc("last_month", "month"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select(*keys, F.explode(months).alias("month_start")).select(
        *keys, business_month_end("month_start").alias("month_end")
    )


def month_end_last(panel: DataFrame) -> DataFrame:
    """Each asset's last observed return per business month; months without one are kept as NULL."""
    obs = drop_missing(panel).withColumn("month_end", business_month_end("date"))
    last = obs.groupBy("asset", "month_end").agg(
        F.max("date").alias("last_date"), F.max_by("ret", "date").alias("ret")
    )
    bounds = last.groupBy("asset").agg(F.min("month_end").alias("first_month"), F.max("month_end").alias("last_month"))
    return (
        month_spine(bounds)
        .join(last, ["asset", "month_end"], "left")
        .select("asset", "month_end", "ret", "last_date")
    )


def monthly_returns(panel: DataFrame) -> DataFrame:
    """Each asset's compounded return per business month (NULL for a month without returns)."""
    obs = drop_missing(panel).withColumn("month_end", business_month_end("date"))
    per_month = obs.groupBy("asset", "month_end").agg(
        (F.product(F.lit(1.0) + F.col("ret")) - F.lit(1.0)).alias("month_ret"),
        F.count("ret").alias("n_obs"),
    )
    bounds = per_month.groupBy("asset").agg(
        F.min("month_end").alias("first_month"), F.max("month_end").alias("last_month")
    )
    return (
        month_spine(bounds)
        .join(per_month, ["asset", "month_end"], "left")
        .select("asset", "month_end", "month_ret", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"))
    )


def monthly_index_vol(panel: DataFrame) -> DataFrame:
    """Month-end as-written index and annualised exponential volatility, carried forward.

    The volatility is the unbiased exponentially weighted std of the returns
    with centre of mass 60, times sqrt(261).  The first month's index is 1.
    """
    obs = with_observation_index(drop_missing(panel))
    obs = ewm_std(obs, "ret", keys=KEYS, order="date", alpha=1.0 / (1.0 + VOL_COM), out="vol")
    obs = obs.withColumn("vol", F.col("vol") * math.sqrt(VOL_DAYS_PER_YEAR)).withColumn(
        "month_end", business_month_end("date")
    )
    p = F.col("price_index_as_written")
    per_month = obs.groupBy("asset", "month_end").agg(
        F.max_by(p, F.when(p.isNotNull(), F.col("date"))).alias("price_index"),
        F.max_by(F.col("vol"), F.when(F.col("vol").isNotNull(), F.col("date"))).alias("vol"),
    )
    bounds = per_month.groupBy("asset").agg(
        F.min("month_end").alias("first_month"), F.max("month_end").alias("last_month")
    )
    cum = ordered(KEYS, "month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = month_spine(bounds).join(per_month, ["asset", "month_end"], "left")
    first = F.row_number().over(ordered(KEYS, "month_end")) == 1
    return filled.select(
        "asset",
        "month_end",
        F.when(first, F.lit(1.0)).otherwise(F.last("price_index", ignorenulls=True).over(cum)).alias("price_index"),
        F.last("vol", ignorenulls=True).over(cum).alias("vol"),
    )


def periodic_sharpe(panel: DataFrame) -> DataFrame:
    """Buy-and-hold Sharpe ratio of each asset on daily returns and on compounded monthly returns."""
    daily = drop_missing(panel).groupBy("asset").agg(
        safe_div(F.avg("ret"), F.stddev_samp("ret")).alias("d"), F.count("ret").alias("nd")
    )
    monthly = monthly_returns(panel).groupBy("asset").agg(
        safe_div(F.avg("month_ret"), F.stddev_samp("month_ret")).alias("m"), F.count("month_ret").alias("nm")
    )
    return daily.join(monthly, "asset", "left").select(
        "asset",
        F.when(F.col("nd") >= 2, F.col("d") * math.sqrt(DAYS_PER_YEAR)).alias("sharpe_daily"),
        F.when(F.col("nm") >= 2, F.col("m") * math.sqrt(12)).alias("sharpe_monthly"),
    )
