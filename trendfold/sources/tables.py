"""Table sinks and lineage cuts.

Long jobs write their intermediate tables (panel, signal table, portfolio,
fold scores) into the shared folder named by the session's
``spark.checkpoint.dir``.  Reading a written table back cuts the lineage, so a
lost executor costs a re-read of Parquet instead of a recomputation of every
window upstream.  On a cluster without a shared folder these jobs raise an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or ``None`` when the session names none.

    A local-mode session without one (a single machine, as in tests) gets a
    fresh folder of its own; a cluster session never falls back to a
    machine-local folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if value:
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    if spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        folder = tempfile.mkdtemp(prefix="trendfold-")
        spark.conf.set(CHECKPOINT_CONF, folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    return None


def write_table(
    df: DataFrame,
    path: str,
    *,
    keys: list[str] | None = None,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``keys`` the rows are hash-clustered on the leading key and sorted by
    all keys within each file, so readers that filter or group on the key touch
    few row groups.
    """
    out = df
    if keys:
        out = out.repartition(keys[0]).sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class Workspace:
    """A per-run folder under the shared checkpoint folder for intermediate tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or shared_dir(spark)
        self.root = None if base is None else f"{base}/trendfold-{run_id or uuid.uuid4().hex}"

    @property
    def enabled(self) -> bool:
        return self.root is not None

    def path(self, name: str) -> str:
        if self.root is None:
            raise RuntimeError(f"no shared folder: set {CHECKPOINT_CONF} on the session")
        return f"{self.root}/{name}"

    def materialize(self, df: DataFrame, name: str, *, keys: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back (a lineage cut)."""
        target = self.path(name)
        write_table(df, target, keys=keys)
        return self.spark.read.parquet(target)
