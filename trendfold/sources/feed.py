"""The raw daily return feed: explicit-schema read, strict date validation and the merge into the panel.

The feed holds one row per delivered record.  A contract and day can arrive
many times (exact repeats, later corrections, several contributors), and one
contract may hold a large share of all records.  The merge therefore groups by
``(asset, date)`` - a key with many distinct values even for the hot contract -
so Spark's partial aggregation collapses repeats on the map side before the
shuffle, and no single task ever holds one contract's raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendfold.functions.dates import strict_iso_date
from trendfold.functions.numeric import nan_to_null

FEED_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("ret", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PANEL_COLUMNS = ["asset", "date", "ret", "source", "loaded_at"]


def read_return_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed (Parquet) with the explicit feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def with_trade_day(feed: DataFrame) -> DataFrame:
    """Add ``date`` (strictly parsed ``trade_date``, NULL when invalid) to feed records."""
    return feed.withColumn("date", strict_iso_date("trade_date"))


def rejection_reason(trade_date: Column, date: Column) -> Column:
    """``'null_date'`` for a missing trade date, ``'bad_date'`` for one that fails validation."""
    return F.when(trade_date.isNull(), F.lit("null_date")).when(date.isNull(), F.lit("bad_date"))


def valid_records(feed: DataFrame) -> DataFrame:
    """Records whose trade date validates, with ``ret`` NaN mapped to NULL."""
    return (
        with_trade_day(feed)
        .where(F.col("date").isNotNull())
        .withColumn("ret", nan_to_null("ret"))
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Every record rejected by date validation, unchanged, with its reason.

    Together with :func:`valid_records` this partitions the feed exactly:
    repeated records keep their multiplicity on both sides.
    """
    dated = with_trade_day(feed)
    return dated.where(F.col("date").isNull()).select(
        *[F.col(c) for c in FEED_SCHEMA.fieldNames()],
        rejection_reason(F.col("trade_date"), F.col("date")).alias("reason"),
    )


def _micros_since_epoch(ts: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970-01-01, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def winner_key() -> Column:
    """Struct whose minimum is the winning record of an ``(asset, date)``.

    Order: latest ``loaded_at``, then largest ``batch_id``, then smallest
    ``source``, then a non-null ``ret`` over a NULL one, then the larger ``ret``.
    The payload fields ride along so a single ``min`` returns the whole record.
    """
    return F.struct(
        (-_micros_since_epoch(F.col("loaded_at"))).alias("k_loaded"),
        (-F.col("batch_id")).alias("k_batch"),
        F.col("source").alias("k_source"),
        F.col("ret").isNull().alias("k_null"),
        (-F.col("ret")).alias("k_ret"),
        F.col("ret").alias("ret"),
        F.col("source").alias("source"),
        F.col("loaded_at").alias("loaded_at"),
    )


def merge_records(records: DataFrame) -> DataFrame:
    """Reduce validated records to the panel: one winning record per ``(asset, date)``.

    ``asset`` is compared exactly (case, spaces and Unicode matter).  The
    winner's ``ret`` is kept even when NULL, so a later NULL correction replaces
    an earlier value.  The result does not depend on record order, and feeding
    the same records twice changes nothing (``min`` is idempotent).
    """
    return (
        records.groupBy("asset", "date")
        .agg(F.min(winner_key()).alias("w"))
        .select("asset", "date", "w.ret", "w.source", "w.loaded_at")
    )


def load_panel(feed: DataFrame) -> DataFrame:
    """Validate and merge a raw feed into the returns panel ``(asset, date, ret, source, loaded_at)``."""
    return merge_records(valid_records(feed))


def returns(panel: DataFrame) -> DataFrame:
    """The three analysis columns of the panel."""
    return panel.select("asset", "date", "ret")
