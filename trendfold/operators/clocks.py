"""The panel's two clocks and its calendar.

* **Observation clock** - an asset's rows with an observed (non-null) return,
  in date order.
* **Calendar clock** - an asset placed on every panel trading day between its
  first and last observed return; days without an observation carry a NULL
  return, which ages exponential weights and voids rolling windows.

The calendar clock is built in a single shuffle by asset: a spine of
(asset, day) rows is unioned with the panel rows and reduced per
``(asset, date)`` on data already hash-partitioned by asset, so every window
that follows (all of them partition by asset) reuses that partitioning.  The
set of panel days is bounded by the calendar (about 261 rows a year), not by
the data volume, so it is broadcast, and the spine is not shuffled by date first.

The rows are narrow when they are shuffled, and the windows then add dozens of
columns.  The partitions are therefore counted by contracts and not by bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfold.functions.dates import business_month_end

KEYS = ["asset"]
#: Contracts of one task; forty years of one are about 10,000 rows.
CONTRACTS_PER_TASK = 32


def drop_missing(panel: DataFrame) -> DataFrame:
    """The observation clock: panel rows with an observed return."""
    return panel.where(F.col("ret").isNotNull()).select("asset", "date", "ret")


def select_assets(panel: DataFrame, assets: list[str]) -> DataFrame:
    """Panel rows of the listed contract codes, matched exactly (case and spaces matter)."""
    codes = sorted(set(assets))
    return panel.where(F.col("asset").isin(codes)).select("asset", "date", "ret")


def panel_days(panel: DataFrame) -> DataFrame:
    """Distinct dates of the panel, NULL returns included."""
    return panel.select("date").distinct()


def trading_calendar(panel: DataFrame) -> DataFrame:
    """Each panel day with its business-month label."""
    return panel_days(panel).withColumn("month_end", business_month_end("date"))


def observed_span(panel: DataFrame) -> DataFrame:
    """First and last date with an observed return, per asset that has one."""
    return (
        panel.where(F.col("ret").isNotNull())
        .groupBy("asset")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def contract_partitions(panel: DataFrame, per_task: int | None = None) -> int:
    """Partitions for windows over whole contracts: a task's rows stay few however many contracts there are."""
    contracts = panel.select("asset").distinct().count()
    cores = panel.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-contracts // (per_task or CONTRACTS_PER_TASK)), min(contracts, cores))


def calendar_clock(panel: DataFrame, *, days: DataFrame | None = None, num_partitions: int | None = None) -> DataFrame:
    """Every panel day from each asset's first to last observed return, with its ret (NULL if absent).

    ``days`` gives the panel days where ``panel`` holds only some of the assets.  The
    result is hash-partitioned by asset, by default into ``contract_partitions``.
    """
    span = observed_span(panel)
    days = panel_days(panel) if days is None else days
    spine = (
        span.select("asset", F.explode(F.sequence("first_date", "last_date")).alias("date"))
        .join(F.broadcast(days), "date")
        .select("asset", "date", F.lit(None).cast("double").alias("ret"), F.lit(True).alias("in_span"))
    )
    rows = panel.select("asset", "date", "ret", F.lit(False).alias("in_span"))
    both = spine.unionByName(rows).repartition(num_partitions or contract_partitions(panel), "asset")
    return (
        both.groupBy("asset", "date")
        .agg(F.max("ret").alias("ret"), F.max("in_span").alias("in_span"))
        .where(F.col("in_span"))
        .select("asset", "date", "ret")
    )


def panel_profile(panel: DataFrame) -> DataFrame:
    """Per asset: panel rows, observed returns, first and last observed day."""
    observed = F.col("ret").isNotNull()
    return panel.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("ret").alias("n_obs"),
        F.min(F.when(observed, F.col("date"))).alias("first_date"),
        F.max(F.when(observed, F.col("date"))).alias("last_date"),
    )


def series_start(panel: DataFrame) -> DataFrame:
    """First day with an observed return, per asset that has one."""
    return observed_span(panel).select("asset", F.col("first_date").alias("start_date"))


def last_rows(panel: DataFrame, n: int = 831) -> DataFrame:
    """Each asset's last ``n`` observation-clock rows; ``row_from_end`` is 1 for the latest."""
    from pyspark.sql import Window

    w = Window.partitionBy("asset").orderBy(F.col("date").desc())
    return (
        drop_missing(panel)
        .withColumn("row_from_end", F.row_number().over(w))
        .where(F.col("row_from_end") <= n)
    )
