"""Jobs that load, validate and describe the returns panel.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.operators import clocks, joins, signals, summary, windows
from trendfold.plans import inputs
from trendfold.sources import check_unique_key, quarantine, report_files, wide_files
from trendfold.sources.panel_store import PanelStore
from trendfold.sources.tables import Workspace
from trendfold.sources.versioned_tables import with_parts

DEFAULT_SELECTION = ["ZQ1"]


def load_returns(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Validated and merged returns panel, one row per contract and trading day, as a written table.

    With ``store``, a folder that keeps the panel between runs, the feed in ``data_dir``
    may hold new deliveries alone; only the years that they touch are written again.
    """
    if store is not None:
        kept = PanelStore(spark, store)
        kept.upsert(inputs.feed(spark, data_dir))
        return kept.panel()
    return Workspace(spark).materialize(inputs.panel(spark, data_dir), "panel", keys=["asset", "date"])


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the last month of deliveries rewrites in a panel that holds all earlier ones.

    One row per contract bucket and year of the panel: its contract-days and whether
    they were written again.  Records without a delivery time count as early.
    """
    feed = inputs.feed(spark, data_dir)
    month = F.date_trunc("month", F.col("loaded_at").cast("timestamp_ntz")).cast("timestamp_ntz")
    last = feed.agg(F.max(month).alias("last")).first()["last"]
    late = F.coalesce(month == F.lit(last).cast("timestamp_ntz"), F.lit(False))
    kept = PanelStore(spark, Workspace(spark).path("kept_panel"))
    kept.upsert(feed.where(~late))
    rewritten = [f"{bucket}/{year}" for bucket, year in kept.upsert(feed.where(late))]
    parts = with_parts(kept.panel()).groupBy("bucket", "year").agg(F.count("*").alias("n_rows"))
    return parts.withColumn("rewritten", F.concat_ws("/", "bucket", "year").isin(*rewritten))


def quarantine_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed records rejected by date validation, with the reason, as a written table."""
    return Workspace(spark).materialize(quarantine(inputs.feed(spark, data_dir)), "quarantine")


def load_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract dimension as a written table: text kept exactly as delivered, codes unique and never null."""
    table = Workspace(spark).materialize(inputs.instruments(spark, data_dir), "instruments")
    check_unique_key(table, "asset")
    return table


def load_signal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test signal panels in one long table with parsed dates."""
    return inputs.signal_sets(spark, data_dir)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return clocks.panel_profile(inputs.panel(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return clocks.trading_calendar(inputs.panel(spark, data_dir))


def select_assets(spark: SparkSession, data_dir: str, assets: list[str] | None = None) -> DataFrame:
    return clocks.select_assets(inputs.panel(spark, data_dir), DEFAULT_SELECTION if assets is None else assets)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clocks.drop_missing(inputs.panel(spark, data_dir))


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.wide_panel(inputs.returns(spark, data_dir))


def join_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_asset_metadata(inputs.returns(spark, data_dir), inputs.instruments(spark, data_dir))


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return clocks.calendar_clock(inputs.returns(spark, data_dir))


def align_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.align_signals(inputs.returns(spark, data_dir), inputs.signal_sets(spark, data_dir))


def series_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return clocks.series_start(inputs.panel(spark, data_dir))


def last_rows(spark: SparkSession, data_dir: str, n: int = 831) -> DataFrame:
    return clocks.last_rows(inputs.returns(spark, data_dir), n)


def annual_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.annual_moments(inputs.returns(spark, data_dir))


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.skew_kurtosis(inputs.returns(spark, data_dir))


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded per-contract overview, sorted by class and description; also written in that order."""
    table = summary.asset_summary(inputs.returns(spark, data_dir), inputs.instruments(spark, data_dir))
    return summary.in_report_order(Workspace(spark).materialize(table, "asset_summary"))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset summary as one comma-separated file for people; returns its numbered records."""
    space = Workspace(spark)
    table = space.materialize(summary.asset_summary(inputs.returns(spark, data_dir), inputs.instruments(spark, data_dir)), "asset_summary")
    records = space.materialize(report_files.summary_records(table, summary.report_order()), "records")
    report_files.write_text_file(records, space.path("report_csv"))
    return records.orderBy("line_no")


def load_wide_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide return files as a written panel, one row per contract and day; rejected lines are written beside it."""
    space = Workspace(spark)
    lines = wide_files.parsed_lines(spark.read.parquet(inputs.table_path(data_dir, "return_files")))
    lines = space.materialize(lines, "wide_lines")
    space.materialize(wide_files.rejected_lines(lines), "rejected_lines")
    return space.materialize(wide_files.long_returns(lines), "wide_returns", keys=["asset", "date"])


def month_end_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.month_end_last(inputs.returns(spark, data_dir))


def monthly_index_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_index_vol(inputs.returns(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_returns(inputs.returns(spark, data_dir))


def periodic_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.periodic_sharpe(inputs.returns(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = signals.with_observation_index(clocks.drop_missing(inputs.returns(spark, data_dir)))
    return obs.select("asset", "date", "price_index", "price_index_as_written")


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.index_changes(inputs.returns(spark, data_dir)).select("asset", "date", "change")


def ewm_mean(spark: SparkSession, data_dir: str, alpha: float = 1.0 / 8.0) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    return windows.ewm_mean(clock, "ret", keys=["asset"], order="date", alpha=alpha).select("asset", "date", "ewm_mean")


def ewm_std(spark: SparkSession, data_dir: str, span: float = 60.0) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    alpha = windows.resolve_alpha(span=span)
    return windows.ewm_std(clock, "ret", keys=["asset"], order="date", alpha=alpha).select("asset", "date", "ewm_std")


def rolling_std(spark: SparkSession, data_dir: str, n: int = 21) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    return windows.rolling_std(clock, "ret", n, keys=["asset"], order="date", out="std_n").select("asset", "date", "std_n")


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    out = windows.rolling_sum(clock, "ret", [21, 63, 126, 252], keys=["asset"], order="date")
    return out.select("asset", "date", "sum_21", "sum_63", "sum_126", "sum_252")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    out = windows.price_index(clock, keys=["asset"], order="date")
    return out.select("asset", "date", "price_index")


def vol_normalized_index(spark: SparkSession, data_dir: str) -> DataFrame:
    clock = clocks.calendar_clock(inputs.returns(spark, data_dir))
    out = windows.price_index(clock, keys=["asset"], order="date")
    out = out.withColumn("price_index", F.when(F.col("ret").isNotNull(), F.col("price_index")))
    alpha = windows.resolve_alpha(span=60)
    out = windows.ewm_std(out, "ret", keys=["asset"], order="date", alpha=alpha)
    return out.select("asset", "date", F.when(F.col("ewm_std") != 0, F.col("price_index") / F.col("ewm_std")).alias("value"))


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (registered as views under their names)
# that state what the panel jobs return; tests compare the Spark jobs with them.

VALID_RECORDS_SQL = """
SELECT asset, CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret, source, batch_id, loaded_at
FROM return_feed
WHERE regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(trade_date, '%Y-%m-%d') IS NOT NULL
"""

PANEL_SQL = f"""
SELECT asset, date, ret, source, loaded_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY asset, date
    ORDER BY loaded_at DESC, batch_id DESC, source ASC, (ret IS NULL) ASC, ret DESC) AS rk
  FROM ({VALID_RECORDS_SQL}) v
) WHERE rk = 1
"""

QUARANTINE_SQL = """
SELECT asset, trade_date, ret, source, batch_id, loaded_at,
       CASE WHEN trade_date IS NULL THEN 'null_date' ELSE 'bad_date' END AS reason
FROM return_feed
WHERE trade_date IS NULL
   OR NOT regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(trade_date, '%Y-%m-%d') IS NULL
"""

PANEL_PROFILE_SQL = f"""
SELECT asset, count(*) AS n_rows, count(ret) AS n_obs,
       min(CASE WHEN ret IS NOT NULL THEN date END) AS first_date,
       max(CASE WHEN ret IS NOT NULL THEN date END) AS last_date
FROM ({PANEL_SQL}) p GROUP BY asset
"""

SERIES_START_SQL = f"""
SELECT asset, min(date) AS start_date FROM ({PANEL_SQL}) p WHERE ret IS NOT NULL GROUP BY asset
"""

# Last Monday-to-Friday day of the month of d.
_LABEL = "(last_day({d}) - CAST(greatest(isodow(last_day({d})) - 5, 0) AS INTEGER))"

TRADING_CALENDAR_SQL = f"""
SELECT date,
       CASE WHEN date <= {_LABEL.format(d='date')} THEN {_LABEL.format(d='date')}
            ELSE {_LABEL.format(d="(date_trunc('month', date) + INTERVAL 1 MONTH)::DATE")} END AS month_end
FROM (SELECT DISTINCT date FROM ({PANEL_SQL}) p) d
"""

SELECT_ASSETS_SQL = f"""
SELECT asset, date, ret FROM ({PANEL_SQL}) p WHERE asset IN ('ZQ1')
"""

DROP_MISSING_SQL = f"""
SELECT asset, date, ret FROM ({PANEL_SQL}) p WHERE ret IS NOT NULL
"""

JOIN_ASSET_METADATA_SQL = f"""
SELECT p.asset, p.date, p.ret, i.asset_class, i.futures
FROM ({PANEL_SQL}) p JOIN instruments i ON p.asset = i.asset
"""

LOAD_INSTRUMENTS_SQL = "SELECT asset, asset_class, futures FROM instruments"

LOAD_SIGNAL_SETS_SQL = """
SELECT asset, CAST(try_strptime(signal_date, '%Y-%m-%d') AS DATE) AS date, split,
       max(CASE WHEN isnan(x_t) THEN NULL ELSE x_t END) AS x_t
FROM signal_sets
WHERE regexp_full_match(signal_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(signal_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3
"""

ALIGN_SIGNALS_SQL = f"""
WITH p AS ({PANEL_SQL}),
     s AS (SELECT asset, date, max(x_t) AS x_t FROM ({LOAD_SIGNAL_SETS_SQL}) q GROUP BY 1, 2)
SELECT coalesce(p.asset, s.asset) AS asset, coalesce(p.date, s.date) AS date, p.ret, s.x_t,
       p.asset IS NOT NULL AS in_panel, s.asset IS NOT NULL AS in_signals
FROM p FULL OUTER JOIN s ON p.asset = s.asset AND p.date = s.date
"""

ANNUAL_MOMENTS_SQL = f"""
WITH o AS (
  SELECT asset, date, ret, row_number() OVER w - 1 AS i, product(1 + ret) OVER w AS p
  FROM ({DROP_MISSING_SQL}) d
  WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), aw AS (
  SELECT asset, date, CASE WHEN i = 0 THEN 1.0 ELSE p END AS p FROM o
), c AS (
  SELECT asset, p / nullif(lag(p) OVER (PARTITION BY asset ORDER BY date), 0) - 1 AS change FROM aw
)
SELECT asset, avg(change) * 252 AS mean, stddev_samp(change) * sqrt(252) AS std,
       (avg(change) * 252) / nullif(stddev_samp(change) * sqrt(252), 0) AS sharpe_ratio,
       count(change) AS n_changes
FROM c GROUP BY asset
"""
