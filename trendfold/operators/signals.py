"""Trend signals: price index, MACD of the index, normalised MACD, trend estimate and position.

The operators accept an asset series on either clock - columns
``(asset, date, ret)`` with ``ret`` possibly NULL.  Every observation-clock
statistic is a window over the rows with a return (``observed``), apart from the
others.  The signals of a calendar-clock frame therefore come out of the same
per-asset partitioning as the calendar statistics the backtest needs, without a
join between the two clocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendfold.functions.numeric import position_from_trend, safe_div
from trendfold.operators.windows import ExpSum, Trailing, exp_weighted_sums, running, trailing

KEYS = ["asset"]
CLOCK = ["asset", "observed"]
# Fast and slow horizons of the three MACD pairs; each uses alpha = 1 / horizon.
HORIZON_PAIRS = ((8, 24), (16, 48), (32, 96))
# Rows of index volatility that normalise a MACD, and rows of MACD volatility that normalise it again.
INDEX_VOL_ROWS = 63
SIGNAL_VOL_ROWS = 252


def pair_name(fast: int, slow: int) -> str:
    return f"{fast}_{slow}"


def with_observation_index(df: DataFrame, *, ret: str = "ret") -> DataFrame:
    """Add ``observed``, ``obs_i`` (observation-clock row), ``price_index`` (compounded, NULL off the clock)
    and ``price_index_as_written`` (the same with row 0 set to 1, the first return not rebased)."""
    cum = running(KEYS, "date")
    observed = F.col(ret).isNotNull()
    out = df.withColumns(
        {
            "observed": observed,
            "obs_i": F.count(ret).over(cum) - 1,
            "price_index": F.when(observed, F.product(F.lit(1.0) + F.col(ret)).over(cum)),
        }
    )
    return out.withColumn(
        "price_index_as_written",
        F.when(observed, F.when(F.col("obs_i") == 0, F.lit(1.0)).otherwise(F.col("price_index"))),
    )


def macd(df: DataFrame, *, index: str = "price_index", pairs=HORIZON_PAIRS) -> DataFrame:
    """``macd_S_L = m_S - m_L``: adjusted exponential means of ``index`` with alpha 1/S and 1/L.

    Requires :func:`with_observation_index`.  On the observation clock every
    row has a value, so the weight total is the closed form
    ``(1 - d^(i+1)) / (1 - d)`` and only the weighted sums need windows.
    """
    horizons = sorted({h for pair in pairs for h in pair})
    value = F.col(index)
    sums = [ExpSum(f"__ms_{h}", 1.0 - 1.0 / h, value) for h in horizons]
    out = exp_weighted_sums(df, sums, keys=CLOCK, order="date")
    for h in horizons:
        d = 1.0 - 1.0 / h
        weight = (F.lit(1.0) - F.pow(F.lit(d), F.col("obs_i") + 1)) / F.lit(1.0 - d)
        out = out.withColumn(f"__m_{h}", F.when(value.isNotNull(), F.col(f"__ms_{h}") / weight))
    for fast, slow in pairs:
        out = out.withColumn(f"macd_{pair_name(fast, slow)}", F.col(f"__m_{fast}") - F.col(f"__m_{slow}"))
    return out.drop(*[f"__ms_{h}" for h in horizons], *[f"__m_{h}" for h in horizons])


def macd_normalized(df: DataFrame, *, index: str = "price_index", pairs=HORIZON_PAIRS) -> DataFrame:
    """``q = macd / std63(index)`` then ``y = q / std252(q)``, both over observation-clock rows.

    ``q`` is NULL before row 62 or on a zero std; ``y`` is NULL unless all 252
    ``q`` of its window exist (first ``y`` at row 313) or on a zero std.
    Requires :func:`macd`.
    """
    out = trailing(df, [Trailing(index, INDEX_VOL_ROWS, std="__p_std")], keys=CLOCK, order="date")
    names = [pair_name(fast, slow) for fast, slow in pairs]
    out = out.withColumns({f"__q_{nm}": safe_div(F.col(f"macd_{nm}"), F.col("__p_std")) for nm in names})
    out = trailing(out, [Trailing(f"__q_{nm}", SIGNAL_VOL_ROWS, std=f"__qs_{nm}") for nm in names], keys=CLOCK, order="date")
    out = out.withColumns({f"y_{nm}": safe_div(F.col(f"__q_{nm}"), F.col(f"__qs_{nm}")) for nm in names})
    return out.drop("__p_std", *[f"__{x}_{pair_name(a, b)}" for a, b in pairs for x in ("q", "qs")])


def trend_score(df: DataFrame, *, pairs=HORIZON_PAIRS) -> DataFrame:
    """``trend`` = mean of the non-null normalised MACDs; NULL when all are NULL."""
    ys = [F.col(f"y_{pair_name(a, b)}") for a, b in pairs]
    total = sum((F.coalesce(y, F.lit(0.0)) for y in ys), F.lit(0.0))
    count = sum((F.when(y.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for y in ys), F.lit(0))
    return df.withColumn("trend", F.when(count > 0, total / count))


def position_size(df: DataFrame, *, trend: str = "trend", out: str = "position") -> DataFrame:
    """Bounded position ``trend * exp(-trend^2 / 4) / 0.89``."""
    return df.withColumn(out, position_from_trend(trend))


def signal_frame(df: DataFrame, *, index: str = "price_index") -> DataFrame:
    """Index, MACDs, normalised MACDs, trend and position on one asset-partitioned frame."""
    out = with_observation_index(df)
    out = macd(out, index=index)
    out = macd_normalized(out, index=index)
    out = trend_score(out)
    return position_size(out)


def trend_signals(df: DataFrame) -> DataFrame:
    """The daily signal table ``(asset, date, price_index, trend, position)`` on observation-clock rows."""
    return (
        signal_frame(df)
        .where(F.col("ret").isNotNull())
        .select("asset", "date", "price_index", "trend", "position")
    )


def cross_asset_trend(y_rows: DataFrame, assets: DataFrame, *, pairs=HORIZON_PAIRS) -> DataFrame:
    """The original cross-contract averaging of trend estimates.

    For each date, assets are visited in ascending code order; every asset of
    the panel counts, with or without a row that day.  With ``s, c`` the sum
    and count of an asset's non-null ``y`` that day and state ``M = N = 0``:
    if ``N + c = 0`` its trend is NULL and nothing changes; otherwise
    ``M <- (M N + s) / (N + c)`` is its trend and ``N <- N + c + 1``.

    The fold is evaluated without a sequential loop.  Every visited asset
    adds its mean as one more observation, so with ``Sigma = M N`` the state
    obeys ``Sigma_k = rho_k (Sigma_(k-1) + s_k)``, ``rho_k = N_k / (N_k - 1)``, a
    linear recurrence solved by running aggregates per date over the assets
    present that day, in rank order:

    * ``N`` before rank ``r`` is ``C_before + r - r0`` (``C`` the running count
      of ``y``, ``r0`` the first rank with ``c > 0``); absent assets only add 1;
    * ``F`` is the running product of ``f = N_before / (N_before + c)`` over
      ranks with ``c > 0`` (``1 / c`` at ``r0``), so ``prod rho = N * F``;
    * ``M = F * sum_j s_j / (N_before_j * F_before_j)`` (the first term is ``s`` itself).

    ``y_rows``: ``(asset, date, y_...)`` on observation-clock rows.
    ``assets``: the distinct assets of the panel.
    """
    ranks = assets.select("asset").distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy("asset")) - 1
    )
    ys = [F.col(f"y_{pair_name(a, b)}") for a, b in pairs]
    s = sum((F.coalesce(y, F.lit(0.0)) for y in ys), F.lit(0.0))
    c = sum((F.when(y.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for y in ys), F.lit(0))
    rows = y_rows.join(ranks, "asset").withColumn("s", s).withColumn("c", c)
    by_rank = Window.partitionBy("date").orderBy("rank")
    cum = by_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_rank.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("r0", F.min(F.when(F.col("c") > 0, F.col("rank"))).over(Window.partitionBy("date")))
    rows = rows.withColumn("c_before", F.coalesce(F.sum("c").over(before), F.lit(0)))
    n_before = F.when(F.col("rank") > F.col("r0"), F.col("c_before") + F.col("rank") - F.col("r0")).otherwise(F.lit(0))
    factor = F.when(
        F.col("c") > 0,
        F.when(n_before > 0, n_before / (n_before + F.col("c"))).otherwise(F.lit(1.0) / F.col("c")),
    )
    rows = rows.withColumn("n_before", n_before).withColumn("f", factor)
    rows = rows.withColumn("f_cum", F.product("f").over(cum)).withColumn(
        "f_before", F.coalesce(F.product("f").over(before), F.lit(1.0))
    )
    weight = F.when(F.col("rank") > F.col("r0"), F.col("n_before") * F.col("f_before")).otherwise(F.lit(1.0))
    rows = rows.withColumn("t_cum", F.sum(F.col("s") / weight).over(cum))
    trend = F.when(F.col("rank") >= F.col("r0"), F.col("f_cum") * F.col("t_cum"))
    return rows.withColumn("trend", trend).select("asset", "date", "trend")


def trend_signals_as_written(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Signal table with the as-written index and the cross-contract trend averaging kept."""
    frame = with_observation_index(df)
    frame = macd(frame, index="price_index_as_written")
    frame = macd_normalized(frame, index="price_index_as_written")
    obs = frame.where(F.col("ret").isNotNull())
    ycols = [f"y_{pair_name(a, b)}" for a, b in HORIZON_PAIRS]
    trend = cross_asset_trend(obs.select("asset", "date", *ycols), assets)
    return (
        obs.select("asset", "date", F.col("price_index_as_written").alias("price_index"))
        .join(trend, ["asset", "date"])
        .withColumn("position", position_from_trend("trend"))
    )
