"""Joins with tables whose size is known only at run time, and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfold.sources.tables import Workspace

#: Tables of at most this many rows are sent to every task; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def bounded(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if its counted rows are few; it must be a written one."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def connected(links: DataFrame) -> DataFrame:
    """The least member of every linked node's group, as ``node`` and ``group``.

    ``links`` has pairs ``a`` and ``b``.  Each turn takes the least group among a
    node's neighbours and then the group of that group, so a chain of n links needs
    about log n turns.  Every turn is a written table.
    """
    space = Workspace(links.sparkSession)
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = space.materialize(both.union(both.select("other", "node")).distinct(), "links")
    groups = space.materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "groups0")
    turn = 0
    while True:
        turn += 1
        near = both.join(groups.select(F.col("node").alias("other"), F.col("group").alias("offer")), "other")
        least = near.groupBy("node").agg(F.min("offer").alias("offer"))
        nearer = groups.join(least, "node").select("node", F.col("group").alias("old"), F.least("group", "offer").alias("via"))
        above = groups.select(F.col("node").alias("via"), F.col("group").alias("top"))
        jumped = nearer.join(above, "via").select("node", F.least("via", "top").alias("group"), (F.least("via", "top") < F.col("old")).alias("moved"))
        jumped = space.materialize(jumped, f"groups{turn}")
        groups = jumped.select("node", "group")
        if jumped.where("moved").isEmpty():
            return groups
