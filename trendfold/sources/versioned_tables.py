"""Tables split by contract bucket and year, of which a writer replaces only the parts that change.

Every write goes into a new folder, and a manifest then names the folder that holds each
part's current version.  A crash before that leaves the old tables in force.  Replaced
versions are left for the owner of the folder to delete.  The manifest has one row for
each part, so its size follows the number of years and not that of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 16
MANIFEST = "table string, bucket int, year int, version string"

#: A bucket and a year.
Part = tuple[int, int]
Versions = dict[tuple[str, int, int], str]


def bucket_of(asset: Column | str) -> Column:
    """Stable hash bucket of an asset code."""
    return F.pmod(F.xxhash64(asset), F.lit(BUCKETS)).cast("int")


def with_parts(table: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``year`` to a table with dates; one without contracts is in bucket 0."""
    bucket = bucket_of("asset") if "asset" in table.columns else F.lit(0)
    return table.withColumn("bucket", bucket).withColumn("year", F.year("date"))


def parts_of(table: DataFrame) -> set[Part]:
    """The parts that hold rows of ``table``."""
    return {(r["bucket"], r["year"]) for r in with_parts(table).select("bucket", "year").distinct().collect()}


class VersionedTables:
    """The tables under ``root``; ``schemas`` gives the columns of each by name."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest(self) -> tuple[int, str]:
        """Number and folder name of the last manifest whose write was completed; 0 if there is none."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.path('manifest')}/*/_SUCCESS")
        found = marks.getFileSystem(conf).globStatus(marks) or []
        names = [mark.getPath().getParent().getName() for mark in found]
        return max(((int(name.partition("-")[0]), name) for name in names), default=(0, ""))

    def versions(self) -> Versions:
        """The current version of each part."""
        number, name = self._manifest()
        if not number:
            return {}
        rows = self.spark.read.schema(MANIFEST).json(f"{self.path('manifest')}/{name}").collect()
        return {(r["table"], r["bucket"], r["year"]): r["version"] for r in rows}

    def publish(self, versions: Versions) -> None:
        """Put ``versions`` in force."""
        rows = [(*part, version) for part, version in versions.items()]
        target = f"{self.path('manifest')}/{self._manifest()[0] + 1}-{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.json(target)

    def read(self, name: str, versions: Versions | None = None, parts: set[Part] | None = None) -> DataFrame:
        """Table ``name`` as ``versions`` or the last manifest has it, whole or only some ``parts``."""
        versions = self.versions() if versions is None else versions
        live = {
            f"{version}/{bucket}/{year}": version
            for (table, bucket, year), version in versions.items()
            if table == name and (parts is None or (bucket, year) in parts)
        }
        if not live:
            return self.spark.createDataFrame([], self.schemas[name])
        folders = sorted({f"{self.path(name)}/version={version}" for version in live.values()})
        schema = f"{self.schemas[name]}, version string, bucket int, year int"
        table = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)
        return table.where(F.concat_ws("/", "version", "bucket", "year").isin(*live)).drop("version", "bucket", "year")

    def write(self, table: DataFrame, name: str, parts: set[Part], versions: Versions) -> None:
        """Write new versions of ``parts``, which ``table`` holds in full, and note them in ``versions``."""
        version = f"v{uuid.uuid4().hex}"
        wanted = F.concat_ws("/", "bucket", "year").isin(*(f"{bucket}/{year}" for bucket, year in parts))
        # Rebalancing gives small parts one file each and splits large ones over several tasks.
        split = with_parts(table).where(wanted).hint("rebalance", F.col("bucket"), F.col("year"))
        split.write.partitionBy("bucket", "year").parquet(f"{self.path(name)}/version={version}")
        versions.update({(name, bucket, year): version for bucket, year in parts})
