"""Locations of the input tables inside a data folder, and the shared derived inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfold.operators.clocks import calendar_clock
from trendfold.operators.portfolio import with_trading_vol
from trendfold.operators.signals import signal_frame
from trendfold.sources import (
    load_panel,
    load_signal_sets,
    read_instruments,
    read_return_feed,
    read_search_grid,
    read_signal_sets,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_return_feed(spark, table_path(data_dir, "return_feed"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged returns panel ``(asset, date, ret, source, loaded_at)``."""
    return load_panel(feed(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir).select("asset", "date", "ret")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_instruments(spark, table_path(data_dir, "instruments"))


def signal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_signal_sets(read_signal_sets(spark, table_path(data_dir, "signal_sets")))


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_search_grid(spark, table_path(data_dir, "search_grid"))


def strategy_frame(returns_panel: DataFrame) -> DataFrame:
    """Calendar-clock frame with the signal columns (on observation rows) and the daily trading vol."""
    return with_trading_vol(signal_frame(calendar_clock(returns_panel)))
