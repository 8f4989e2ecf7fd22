"""Joins of the panel with the contract dimension and the external signals, and the wide export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_asset_metadata(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Inner equi-join on the exact asset code; class and description copied unchanged.

    The dimension grows with the number of contracts, so the join strategy is
    left to the optimizer: adaptive execution broadcasts it once its measured
    size is small and keeps a sort-merge join otherwise.
    """
    return returns.join(instruments.select("asset", "asset_class", "futures"), "asset").select(
        "asset", "date", "ret", "asset_class", "futures"
    )


def align_signals(returns: DataFrame, signal_sets: DataFrame) -> DataFrame:
    """Full outer join of returns and the external signal on ``(asset, date)``.

    The signal side is reduced to one row per key first (largest non-null
    ``x_t`` over both splits).
    """
    signal = signal_sets.groupBy("asset", "date").agg(F.max("x_t").alias("x_t")).withColumn("in_signals", F.lit(True))
    left = returns.select("asset", "date", "ret").withColumn("in_panel", F.lit(True))
    return left.join(signal, ["asset", "date"], "full").select(
        "asset",
        "date",
        "ret",
        "x_t",
        F.coalesce("in_panel", F.lit(False)).alias("in_panel"),
        F.coalesce("in_signals", F.lit(False)).alias("in_signals"),
    )


def column_names(codes: list[str], taken: tuple[str, ...] = ("date",)) -> list[str]:
    """A column name for each code: the code itself, or with a number where it differs from an earlier one only in case."""
    used, names = {t.lower() for t in taken}, []
    for code in codes:
        name, n = code, 2
        while name.lower() in used:
            name, n = f"{code}_{n}", n + 1
        used.add(name.lower())
        names.append(name)
    return names


def wide_panel(returns: DataFrame, assets: list[str] | None = None) -> DataFrame:
    """One row per date, one return column per contract (export layout).

    ``assets`` names the contracts and their order; by default all contracts of the
    panel are exported in code-point order.  The list becomes the column list, so
    this is an export for people and tools, never an input to other operators.
    """
    if assets is None:
        assets = [r["asset"] for r in returns.select("asset").distinct().orderBy("asset").collect()]
    wide = returns.groupBy("date").pivot("asset", assets).agg(F.first("ret"))
    return wide.toDF("date", *column_names(assets))
