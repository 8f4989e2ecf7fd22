"""Keep the returns panel, the signal table and the daily portfolio current from the feed as a stream.

The feed is read with Structured Streaming (file source, explicit schema) and
each micro-batch is merged with ``foreachBatch``:

* Rejected records are written to the quarantine table under a partition named
  by the micro-batch id, so a replayed batch overwrites its own rows instead
  of adding them twice.
* Valid records are merged into a kept panel, see :mod:`trendfold.sources.panel_store`.
  A replay after a failure changes nothing, and late records of any age are applied.
* Tables are stored by contract bucket and year.  A batch rewrites the panel only in the
  years of its records, and signals and strategy returns from the first of these years on,
  since they look back and never ahead.  A crash before the end of a batch leaves the old
  tables in force, and the replayed batch starts from them.
* A trading day that is new to the panel changes the calendar of every contract whose
  history covers it, so their strategy returns are computed again too.

Progress is checkpointed under the given folder; a restarted query resumes
after the last committed batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.operators import clocks, portfolio, signals
from trendfold.sources.feed import FEED_SCHEMA, PANEL_COLUMNS, quarantine, valid_records
from trendfold.sources.panel_store import STATE, STATE_SCHEMA, merge_records
from trendfold.sources.tables import shared_dir
from trendfold.sources.versioned_tables import Part, VersionedTables, Versions, parts_of

TABLES = {
    STATE: STATE_SCHEMA,
    "signals": "asset string, date date, price_index double, trend double, position double",
    "strategy": "asset string, date date, strat_ret double",
    "portfolio": "date date, port_ret double, n_assets bigint",
}


def parts_from(changed: set[Part], versions: Versions) -> set[Part]:
    """Each changed bucket's parts from its first changed year to the last year of its panel."""
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for bucket, year in changed:
        first[bucket] = min(year, first.get(bucket, year))
    for table, bucket, year in versions:
        if table == STATE:
            last[bucket] = max(year, last.get(bucket, year))
    return {(bucket, year) for bucket in first for year in range(first[bucket], last[bucket] + 1)}


class FeedStream:
    """Folders of one maintained set of tables: panel state, quarantine, signals, strategy, portfolio."""

    def __init__(self, spark: SparkSession, root: str, *, with_signals: bool = False, with_portfolio: bool = False):
        self.spark = spark
        self.tables = VersionedTables(spark, root, TABLES)
        self.with_signals = with_signals or with_portfolio
        self.with_portfolio = with_portfolio

    def path(self, name: str) -> str:
        return self.tables.path(name)

    # ------------------------------------------------------------------ one micro-batch

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejected = quarantine(batch).withColumn("epoch", F.lit(batch_id))
            if not rejected.isEmpty():
                # A replayed batch replaces its own partition; the others stay as they are.
                rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(
                    self.path("quarantine")
                )
            records = valid_records(batch)
            before = self.tables.versions()
            versions = dict(before)
            touched = merge_records(self.tables, records, versions)
            if not touched:
                return
            if self.with_signals:
                self._refresh_signals(touched, versions)
            if self.with_portfolio:
                years = {year for _, year in touched}
                known = self.tables.read(STATE, before, {(b, y) for _, b, y in before if y in years})
                new_days = clocks.panel_days(records).join(clocks.panel_days(known), "date", "left_anti")
                self._refresh_portfolio(touched, new_days, versions)
            self.tables.publish(versions)
        finally:
            batch.unpersist()

    def _histories(self, parts: set[Part], versions: Versions) -> DataFrame:
        """The whole returns of all contracts in the buckets of ``parts``."""
        buckets = {bucket for bucket, _ in parts}
        return self.tables.read(STATE, versions, {(b, y) for _, b, y in versions if b in buckets}).select("asset", "date", "ret")

    def _refresh_signals(self, touched: set[Part], versions: Versions) -> None:
        table = signals.trend_signals(clocks.drop_missing(self._histories(touched, versions)))
        self.tables.write(table, "signals", parts_from(touched, versions), versions)

    def _refresh_portfolio(self, touched: set[Part], new_days: DataFrame, versions: Versions) -> None:
        panel = self.tables.read(STATE, versions)
        spans = clocks.observed_span(panel).select("asset", F.explode(F.sequence("first_date", "last_date")).alias("date"))
        changed = touched | parts_of(spans.join(F.broadcast(new_days), "date"))
        clock = clocks.calendar_clock(self._histories(changed, versions), days=clocks.panel_days(panel))
        frame = portfolio.with_trading_vol(signals.signal_frame(clock))
        strat = portfolio.strategy_returns(frame).select("asset", "date", "strat_ret")
        written = parts_from(changed, versions)
        self.tables.write(strat, "strategy", written, versions)
        years = {year for _, year in written}
        port = portfolio.portfolio_returns(self.tables.read("strategy", versions, {(b, y) for _, b, y in versions if y in years}))
        self.tables.write(port, "portfolio", {(0, year) for year in years}, versions)

    # ------------------------------------------------------------------ running the query

    def run(self, feed_glob: str, *, files_per_batch: int | None = None) -> None:
        """Read every available feed file as a stream, merge each micro-batch, and stop."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(feed_glob)
        query = (
            stream.writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # ------------------------------------------------------------------ reading the tables

    def panel(self) -> DataFrame:
        return self.tables.read(STATE).select(*PANEL_COLUMNS)

    def quarantine_table(self) -> DataFrame:
        schema = f"{', '.join(f'{c.name} {c.dataType.simpleString()}' for c in FEED_SCHEMA)}, reason string"
        if not self._has_quarantine():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path("quarantine")).select(*FEED_SCHEMA.fieldNames(), "reason")

    def _has_quarantine(self) -> bool:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path("quarantine"))
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    def signals(self) -> DataFrame:
        return self.tables.read("signals")

    def portfolio(self) -> DataFrame:
        return self.tables.read("portfolio")


def feed_glob(data_dir: str) -> str:
    """File pattern of the feed table inside a data folder (one or more Parquet files)."""
    return f"{data_dir.rstrip('/')}/return_feed*.parquet"


def _stream(spark: SparkSession, data_dir: str, name: str, **kw) -> FeedStream:
    """Bring the tables of the feed in ``data_dir`` up to date; a later call resumes where this one stopped."""
    shared = shared_dir(spark)
    if shared is None:
        raise RuntimeError("streaming jobs need a shared folder: set spark.checkpoint.dir on the session")
    source = hashlib.sha256(feed_glob(data_dir).encode()).hexdigest()[:16]
    fs = FeedStream(spark, f"{shared}/trendfold-stream-{name}-{source}", **kw)
    fs.run(feed_glob(data_dir))
    return fs


def stream_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The returns panel maintained from the feed read as a stream."""
    return _stream(spark, data_dir, "returns").panel()


def stream_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal table maintained from the feed read as a stream."""
    return _stream(spark, data_dir, "signals", with_signals=True).signals()


def stream_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily portfolio maintained from the feed read as a stream."""
    return _stream(spark, data_dir, "portfolio", with_portfolio=True).portfolio()
