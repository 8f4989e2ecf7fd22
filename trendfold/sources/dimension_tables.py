"""Readers for the contract dimension, the external signal panels and the model search grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendfold.functions.dates import strict_iso_date
from trendfold.functions.numeric import nan_to_null

INSTRUMENT_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("futures", T.StringType()),
    ]
)

SIGNAL_SET_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("signal_date", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("x_t", T.DoubleType()),
    ]
)

GRID_SETTINGS = T.StructType(
    [
        T.StructField("penalty", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("l1_ratio", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("dropout", T.DoubleType()),
        T.StructField("recurrent_dropout", T.DoubleType()),
    ]
)

SEARCH_GRID_SCHEMA = T.StructType(
    [
        T.StructField("param_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("settings", GRID_SETTINGS),
    ]
)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """The contract dimension, text kept byte for byte (no trimming, no case folding)."""
    return spark.read.schema(INSTRUMENT_SCHEMA).parquet(path)


def check_unique_key(df: DataFrame, key: str) -> None:
    """Raise if ``key`` has NULLs or repeats.  Runs one small aggregate over the dimension."""
    bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        F.col(key).isNull() | (F.col("n") > 1)
    )
    sample = bad.limit(5).collect()
    if sample:
        raise ValueError(f"column {key!r} is not a unique non-null key: {sample}")


def read_signal_sets(spark: SparkSession, path: str) -> DataFrame:
    """Raw pre-split signal panels with the explicit schema."""
    return spark.read.schema(SIGNAL_SET_SCHEMA).parquet(path)


def load_signal_sets(raw: DataFrame) -> DataFrame:
    """One row per valid ``(asset, date, split)``; ``x_t`` the largest non-null value (NaN is NULL).

    Rows whose ``signal_date`` is not a strict ``yyyy-MM-dd`` day are dropped;
    exact repeats collapse in the aggregate.
    """
    return (
        raw.withColumn("date", strict_iso_date("signal_date"))
        .where(F.col("date").isNotNull())
        .groupBy("asset", "date", "split")
        .agg(F.max(nan_to_null("x_t")).alias("x_t"))
    )


def read_search_grid(spark: SparkSession, path: str) -> DataFrame:
    """The model candidate grid ``(param_id, model, settings struct)``."""
    return spark.read.schema(SEARCH_GRID_SCHEMA).parquet(path)


def logistic_candidates(grid: DataFrame) -> DataFrame:
    """Flatten the logistic rows of the grid: ``param_id, penalty, alpha, l1_ratio, max_iter``."""
    return grid.where(F.col("model") == "logistic").select(
        "param_id",
        F.col("settings.penalty").alias("penalty"),
        F.col("settings.alpha").alias("alpha"),
        F.col("settings.l1_ratio").alias("l1_ratio"),
        F.col("settings.max_iter").alias("max_iter"),
    )


def lstm_candidates(grid: DataFrame) -> DataFrame:
    """Flatten the recurrent rows of the grid."""
    return grid.where(F.col("model") == "lstm").select(
        "param_id",
        F.col("settings.units").alias("units"),
        F.col("settings.epochs").alias("epochs"),
        F.col("settings.batch_size").alias("batch_size"),
        F.col("settings.dropout").alias("dropout"),
        F.col("settings.recurrent_dropout").alias("recurrent_dropout"),
    )
