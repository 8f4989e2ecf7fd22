"""The returns panel kept between deliveries of the feed.

The store keeps every tie-breaking field of a day's winning record, so taking in new
records is the same reduction as the first load: the winner of the old winner and the
new records.  Taking in the same records again changes nothing, and late records of any
age are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.sources.feed import PANEL_COLUMNS, valid_records, winner_key
from trendfold.sources.versioned_tables import Part, VersionedTables, Versions, parts_of

STATE = "panel_state"
STATE_SCHEMA = "asset string, date date, ret double, source string, loaded_at timestamp_ntz, batch_id bigint"
STATE_COLUMNS = [*PANEL_COLUMNS, "batch_id"]


def merge_records(tables: VersionedTables, records: DataFrame, versions: Versions) -> set[Part]:
    """Write new versions of the panel's parts that valid ``records`` fall into; returns those parts."""
    records = records.select(*STATE_COLUMNS)
    touched = parts_of(records)
    if touched:
        both = records.unionByName(tables.read(STATE, versions, touched))
        winner = F.min(F.struct(winner_key().alias("k"), "batch_id")).alias("w")
        merged = both.groupBy("asset", "date").agg(winner).select("asset", "date", "w.k.ret", "w.k.source", "w.k.loaded_at", "w.batch_id")
        tables.write(merged, STATE, touched, versions)
    return touched


class PanelStore:
    """A panel in a folder of its own, brought up to date by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = VersionedTables(spark, root, {STATE: STATE_SCHEMA})

    def upsert(self, feed: DataFrame) -> set[Part]:
        """Take in feed records and return the buckets and years that were rewritten.

        A day changes only for a record that wins over the one it has.  Records whose
        trade date is not valid are left out.
        """
        versions = self.tables.versions()
        touched = merge_records(self.tables, valid_records(feed), versions)
        if touched:
            self.tables.publish(versions)
        return touched

    def panel(self) -> DataFrame:
        """The panel ``(asset, date, ret, source, loaded_at)``."""
        return self.tables.read(STATE).select(*PANEL_COLUMNS)
