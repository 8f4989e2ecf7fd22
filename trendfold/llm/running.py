"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, part: Column, order: list[str], value: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same group that come before.

    Rows are ordered by ``part`` and then ``order``.  ``part`` cuts a group into
    pieces: only a piece's own rows meet in one task, and the pieces' totals (one
    row per group and piece) supply what came before it.
    """
    parted = df.withColumn("part", part)
    totals = parted.groupBy(group, "part").agg(F.sum(value).alias("part_total"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        F.col(group).alias("base_group"),
        F.col("part").alias("base_part"),
        F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias("base"),
    )
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(bases, F.col(group).eqNullSafe(F.col("base_group")) & (F.col("part") == F.col("base_part")))
        .withColumn(into, F.col("base") + F.col("within"))
        .drop("part", "within", "base_group", "base_part", "base")
    )
