"""Trend signals, strategy returns, portfolios and risk reports.

The backtest is built from one calendar-clock frame per contract (see
:func:`trendfold.plans.inputs.strategy_frame`): the panel is shuffled by asset
once and every signal and volatility window runs on that partitioning.  Jobs
that end in a report write the signal table and the daily portfolio into the
session's shared folder first when one is configured, so the report stage reads
Parquet instead of recomputing the windows after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.operators import clocks, metrics, portfolio, signals
from trendfold.operators.metrics import REPORT_COLUMNS
from trendfold.operators.windows import ordered
from trendfold.plans import inputs
from trendfold.sources.tables import Workspace

SIGNAL_COLUMNS = ["asset", "date", "price_index", "trend", "position"]


def _obs_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("ret").isNotNull())


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = signals.macd(signals.with_observation_index(clocks.drop_missing(inputs.returns(spark, data_dir))))
    return frame.select("asset", "date", "macd_8_24", "macd_16_48", "macd_32_96")


def macd_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = signals.with_observation_index(clocks.drop_missing(inputs.returns(spark, data_dir)))
    frame = signals.macd_normalized(signals.macd(frame))
    return frame.select("asset", "date", "y_8_24", "y_16_48", "y_32_96")


def trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = signals.signal_frame(clocks.drop_missing(inputs.returns(spark, data_dir)))
    return frame.select("asset", "date", "trend")


def position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = signals.signal_frame(clocks.drop_missing(inputs.returns(spark, data_dir)))
    return frame.select("asset", "date", "trend", "position")


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily signal table, written to the shared folder when one is configured."""
    table = signals.trend_signals(clocks.drop_missing(inputs.returns(spark, data_dir)))
    return Workspace(spark).materialize(table, "signals", keys=["asset", "date"])


def trend_signals_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    rets = inputs.returns(spark, data_dir)
    return signals.trend_signals_as_written(clocks.drop_missing(rets), rets.select("asset"))


def trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    from trendfold.operators.features import trend_label as label

    table = signals.trend_signals(clocks.drop_missing(inputs.returns(spark, data_dir)))
    return label(table).select("asset", "date", "trend", "label", "label_as_written")


def _strategy(spark: SparkSession, data_dir: str, *, lag: int = 1, target: str = "annual") -> DataFrame:
    frame = inputs.strategy_frame(inputs.returns(spark, data_dir))
    return portfolio.strategy_returns(frame, lag=lag, target=target)


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("asset", "date", "strat_ret")


def _portfolio(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = ws or Workspace(spark)
    strat = _strategy(spark, data_dir).select("asset", "date", "strat_ret")
    port = portfolio.portfolio_returns(strat)
    return ws.materialize(port, "portfolio", keys=["date"])


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight daily portfolio of the causal strategy, written when a shared folder is set."""
    return _portfolio(spark, data_dir)


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline risk report of the daily portfolio (signal table and portfolio written first)."""
    ws = Workspace(spark)
    frame = inputs.strategy_frame(inputs.returns(spark, data_dir))
    frame = ws.materialize(
        frame.select("asset", "date", "ret", "price_index", "trend", "position", "sigma_daily"),
        "strategy_frame",
        keys=["asset", "date"],
    )
    ws.materialize(_obs_rows(frame).select(*SIGNAL_COLUMNS), "signals", keys=["asset", "date"])
    strat = portfolio.strategy_returns(frame)
    port = ws.materialize(portfolio.portfolio_returns(strat), "portfolio", keys=["date"])
    report = metrics.performance_report(port, "port_ret")
    return ws.materialize(report, "report")


def _report_of(port: DataFrame, value: str = "port_ret") -> DataFrame:
    return metrics.performance_report(port, value)


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_of(_portfolio(spark, data_dir)).select("sharpe_ratio")


def annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_of(_portfolio(spark, data_dir)).select("annual_return")


def annual_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_of(_portfolio(spark, data_dir)).select("annual_volatility")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_of(_portfolio(spark, data_dir)).select("max_drawdown")


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_of(_portfolio(spark, data_dir)).select("sortino_ratio")


def calmar_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_of(_portfolio(spark, data_dir)).select("calmar_ratio")


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    port = _portfolio(spark, data_dir)
    return metrics.cumulative_returns(port, "port_ret").select("date", "cum_ret")


def monthly_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.monthly_strategy(_portfolio(spark, data_dir))


def asset_strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk report of the strategy on each contract alone."""
    strat = _strategy(spark, data_dir)
    return metrics.performance_report(strat, "strat_ret", keys=["asset"]).select("asset", *REPORT_COLUMNS)


def asset_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk report of an equal-weight portfolio per asset class."""
    strat = _strategy(spark, data_dir).select("asset", "date", "strat_ret")
    classes = inputs.instruments(spark, data_dir).select("asset", "asset_class")
    port = portfolio.portfolio_returns(strat.join(classes, "asset"), keys=["asset_class"])
    return metrics.performance_report(port, "port_ret", keys=["asset_class"]).select("asset_class", *REPORT_COLUMNS)


SCENARIOS = [(lag, target) for lag in (0, 1) for target in ("annual", "daily", "none")]


def backtest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio reports for same-day / previous-day timing crossed with the three volatility targets.

    All six strategies come out of one frame: each scenario is a column, and
    the portfolio is one ``groupBy(scenario, date)`` over the unpivoted columns.
    """
    from trendfold.operators.windows import ordered

    frame = inputs.strategy_frame(inputs.returns(spark, data_dir))
    w = ordered(["asset"], "date")
    cols = []
    for lag, target in SCENARIOS:
        pos = F.col("position") if lag == 0 else F.lag("position", 1).over(w)
        sig = F.col("sigma_daily") if lag == 0 else F.lag("sigma_daily", 1).over(w)
        cols.append(portfolio.scaled_return(F.col("ret"), pos, sig, target=target).alias(f"lag{lag}_{target}"))
    wide = frame.select("asset", "date", *cols)
    names = [f"lag{lag}_{target}" for lag, target in SCENARIOS]
    long = wide.unpivot(["asset", "date"], names, "scenario", "strat_ret")
    port = portfolio.portfolio_returns(long, keys=["scenario"])
    return metrics.performance_report(port, "port_ret", keys=["scenario"]).select("scenario", *REPORT_COLUMNS)


def trend_backtest_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the original arithmetic: averaged trends, same-day position, daily vol target,
    and annual growth over every panel date."""
    rets = inputs.returns(spark, data_dir)
    sig = signals.trend_signals_as_written(clocks.drop_missing(rets), rets.select("asset"))
    clock = portfolio.with_trading_vol(clocks.calendar_clock(rets))
    frame = clock.join(sig.select("asset", "date", "position"), ["asset", "date"], "left")
    strat = portfolio.strategy_returns(frame, lag=0, target="daily")
    port = portfolio.portfolio_returns(strat)
    # Every panel date is a row of the series; days without a traded contract stay NULL.
    days = clocks.panel_days(rets).join(port, "date", "left")
    report = metrics.performance_report(days, "port_ret", count_all_rows=True)
    return report.select(*REPORT_COLUMNS)


def _written_strategy(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """The calendar-clock frame with the weight held into each row and the return it earned."""
    columns = ["asset", "date", "ret", "position", "sigma_daily"]
    frame = inputs.strategy_frame(inputs.returns(spark, data_dir)).select(*columns)
    frame = ws.materialize(frame, "strategy_frame", keys=["asset", "date"])
    unit = portfolio.scaled_return(F.lit(1.0), F.col("position"), F.col("sigma_daily"))
    by_day = ordered(["asset"], "date")
    return portfolio.strategy_returns(frame).withColumn("weight", unit).withColumn("held", F.lag("weight").over(by_day))


def cost_report(spark: SparkSession, data_dir: str, costs: tuple[int, ...] = (0, 1, 2, 5, 10)) -> DataFrame:
    """Turnover and risk report of the strategy net of trading costs, one row per cost in basis points."""
    ws = Workspace(spark)
    traded = _written_strategy(spark, data_dir, ws).where(F.col("strat_ret").isNotNull())
    before = F.coalesce(F.lag("held").over(ordered(["asset"], "date")), F.lit(0.0))
    traded = traded.select("asset", "date", "strat_ret", F.abs(F.col("held") - before).alias("traded"))
    traded = ws.materialize(traded, "turnover", keys=["asset", "date"])
    levels = traded.withColumn("cost_bps", F.explode(F.array(*[F.lit(c) for c in costs])))
    net = F.col("strat_ret") - F.col("cost_bps") / 10_000 * F.col("traded")
    port = levels.groupBy("cost_bps", "date").agg(F.avg(net).alias("port_ret"), F.avg("traded").alias("traded"))
    port = ws.materialize(port, "net_portfolio")
    turnover = port.groupBy("cost_bps").agg((F.avg("traded") * portfolio.DAYS_PER_YEAR).alias("turnover"))
    report = metrics.performance_report(port, "port_ret", keys=["cost_bps"]).join(turnover, "cost_bps")
    return ws.materialize(report.select("cost_bps", "turnover", *REPORT_COLUMNS), "report")


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk reports of the trend strategy, of holding every contract, and of following the past year's sign.

    All three trade the days on which the trend strategy has a return.  Such a day
    and the one before it are both observed, so the past year is summed over
    observed rows alone.
    """
    ws = Workspace(spark)
    unit = portfolio.scaled_return(F.lit(1.0), F.lit(1.0), F.lag("sigma_daily").over(ordered(["asset"], "date")))
    observed = _written_strategy(spark, data_dir, ws).withColumn("unit", unit).where(F.col("ret").isNotNull())
    year = F.sum("ret").over(ordered(["asset"], "date").rowsBetween(-252, -1))
    by_strategy = F.create_map(
        F.lit("long"), F.col("ret") * F.col("unit"),
        F.lit("past_year"), F.col("ret") * F.col("unit") * F.signum("year"),
        F.lit("trend"), F.col("strat_ret"),
    )
    days = observed.withColumn("year", year).where(F.col("strat_ret").isNotNull())
    rets = days.select("date", F.explode(by_strategy).alias("strategy", "strat_ret"))
    port = ws.materialize(portfolio.portfolio_returns(rets, keys=["strategy"]), "portfolios")
    return ws.materialize(metrics.performance_report(port, "port_ret", keys=["strategy"]).select("strategy", *REPORT_COLUMNS), "report")


def next_day_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's target weight for the next trading day, the weight held now, and the trade between them."""
    ws = Workspace(spark)
    last = _written_strategy(spark, data_dir, ws).groupBy("asset").agg(F.max(F.struct("date", "weight", "held")).alias("row"))
    days = clocks.trading_calendar(inputs.panel(spark, data_dir)).select("date")
    after = Window.orderBy(F.col("date").desc())
    stale = days.select(F.col("date").alias("as_of"), (F.row_number().over(after) - 1).cast("long").alias("days_stale"))
    weights = last.select("asset", F.col("row.date").alias("as_of"), F.col("row.weight").alias("target"), F.col("row.held").alias("held"))
    trade = F.coalesce("target", F.lit(0.0)) - F.coalesce("held", F.lit(0.0))
    return ws.materialize(weights.join(stale, "as_of").select("asset", "as_of", "target", "held", trade.alias("trade"), "days_stale"), "trades")
