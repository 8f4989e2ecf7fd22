"""Window operators over per-asset series: compounding, changes, exponential and rolling statistics.

All operators take the series keys and an ordering column and add columns.
They never collect a series: every statistic is a Spark window function over
``partitionBy(keys)``, so one shuffle by asset feeds all of them and further
windows on the same keys reuse that partitioning.

Windows by doubling
-------------------
A statistic of the last ``2h`` rows is made from that of the last ``h`` rows, here
and ``h`` rows earlier.  A few ``lag`` steps of the same sort order thus give the
statistics of 2, 4, 8, ... rows:

* a trailing window of any length is put together from these, so all lengths share
  the steps, and nothing is ever subtracted: a value outside a window leaves no trace;
* for exponential weights, the earlier half is aged by ``decay ** h``, and the steps
  end where that is zero in double precision: no history is cut off, and no weight
  can overflow.

Variances are merged from the halves' variances and the difference of their means,
so equal values give exactly 0, however long ago they were.

Each step holds the series that it is at, and a task runs dozens of steps at once.  Spark
keeps a series of up to 4,096 rows as plain rows; for a longer one, each step takes whole
memory pages of up to 64 MB.  The limit is therefore raised above the length of a daily series.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendfold.functions.numeric import safe_div

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow
PLAIN_ROWS_CONF = "spark.sql.windowExec.buffer.in.memory.threshold"
#: Rows of a series that a window step keeps as plain rows: over sixty years of trading days.
PLAIN_ROWS = 16_384


def keep_plain_rows(spark: SparkSession) -> None:
    """Let window steps keep whole daily series as plain rows, unless the session has a limit of its own."""
    if spark.conf.get(PLAIN_ROWS_CONF, None) is None:
        spark.conf.set(PLAIN_ROWS_CONF, str(PLAIN_ROWS))


def running(keys: list[str], order: str | list[str]) -> Window:
    """Frame from the first row of the series to the current row."""
    order_cols = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(UNBOUNDED, CURRENT)


def ordered(keys: list[str], order: str | list[str]) -> Window:
    order_cols = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*order_cols)


# --------------------------------------------------------------------------- compounding


def price_index(df: DataFrame, ret: str = "ret", *, keys: list[str], order: str, out: str = "price_index") -> DataFrame:
    """Running product of ``1 + ret``; NULL returns are skipped (the index carries over them).

    Uses ``product`` rather than ``exp(sum(log))`` so returns of -1 or below
    give an index of 0 or a negative one instead of failing.
    """
    return df.withColumn(out, F.product(F.lit(1.0) + F.col(ret)).over(running(keys, order)))


def pct_change(df: DataFrame, value: str, *, keys: list[str], order: str, out: str = "change") -> DataFrame:
    """``value / previous value - 1``; NULL on the first row and after a zero."""
    prev = F.lag(value).over(ordered(keys, order))
    return df.withColumn(out, safe_div(F.col(value), prev) - F.lit(1.0))


def forward_fill(df: DataFrame, value: str, *, keys: list[str], order: str, out: str | None = None) -> DataFrame:
    """Carry the last non-null ``value`` forward."""
    return df.withColumn(out or value, F.last(value, ignorenulls=True).over(running(keys, order)))


# --------------------------------------------------------------------------- exponential weights


@dataclass(frozen=True)
class ExpSum:
    """One exponentially weighted sum: ``out = sum decay^(t - i) * term_i`` over all rows up to t; NULL terms weigh 0."""

    out: str
    decay: float
    term: Column


def _steps(decay: float, growth: int = 2) -> list[int]:
    """Row distances 1, ``growth``, ``growth ** 2``, ... over which a weight is more than zero."""
    if not 0.0 < decay < 1.0:
        raise ValueError(f"a decay must lie in (0, 1): {decay}")
    steps = [1]
    while decay ** (growth * steps[-1]) > 0.0:
        steps.append(growth * steps[-1])
    return steps


def exp_weighted_sums(df: DataFrame, sums: list[ExpSum], *, keys: list[str], order: str) -> DataFrame:
    """Add one column per :class:`ExpSum`; they share their windows, which grow fourfold with each step."""
    keep_plain_rows(df.sparkSession)
    w = ordered(keys, order)
    df = df.withColumns({s.out: F.coalesce(s.term.cast("double"), F.lit(0.0)) for s in sums})
    for step in max((_steps(s.decay, 4) for s in sums), key=len, default=[]):
        grown = {}
        for s in sums:
            older = [F.lit(s.decay**n) * F.lag(s.out, n, 0.0).over(w) for n in (step, 2 * step, 3 * step) if s.decay**n > 0.0]
            if older:
                grown[s.out] = sum(older, F.col(s.out))
        df = df.withColumns(grown)
    return df


def resolve_alpha(alpha: float | None = None, *, span: float | None = None, com: float | None = None, halflife_span: float | None = None) -> float:
    """Smoothing factor from exactly one of ``alpha``, ``span`` (2/(s+1)), ``com`` (1/(1+c)) or ``halflife_span`` (1/S)."""
    given = [v is not None for v in (alpha, span, com, halflife_span)]
    if sum(given) != 1:
        raise ValueError("give exactly one of alpha, span, com, halflife_span")
    if alpha is not None:
        return float(alpha)
    if span is not None:
        return 2.0 / (span + 1.0)
    if com is not None:
        return 1.0 / (1.0 + com)
    # Half-life ln(0.5) / ln(1 - 1/S) reduces to alpha = 1/S.
    return 1.0 / float(halflife_span)


def ewm_mean(df: DataFrame, value: str, *, keys: list[str], order: str, alpha: float, out: str = "ewm_mean") -> DataFrame:
    """Adjusted exponentially weighted mean over all history.

    NULL rows get no weight but still age the weights; on such a row the
    previous mean repeats.  NULL until the first non-null value.
    """
    x, total, weight = F.col(value), f"__{out}_total", f"__{out}_weight"
    sums = [ExpSum(total, 1.0 - alpha, x), ExpSum(weight, 1.0 - alpha, F.when(x.isNotNull(), 1.0))]
    df = exp_weighted_sums(df, sums, keys=keys, order=order)
    fresh = F.when(x.isNotNull(), safe_div(F.col(total), F.col(weight)))
    return df.withColumn(out, F.last(fresh, ignorenulls=True).over(running(keys, order))).drop(total, weight)


def ewm_std(df: DataFrame, value: str, *, keys: list[str], order: str, alpha: float, out: str = "ewm_std") -> DataFrame:
    """Unbiased exponentially weighted standard deviation over all history.

    With weights ``u``, the variance is the weighted sum of squares about the mean,
    times ``sum u``, over ``(sum u)^2 - sum u^2``.  The latter is twice the sum of
    ``u_i u_j`` over all pairs, which stays exact where one weight dwarfs the others,
    as after a long gap.  NULL until two non-null values exist; a NULL row repeats the
    previous result.
    """
    keep_plain_rows(df.sparkSession)
    decay, x, w = 1.0 - alpha, F.col(value), ordered(keys, order)
    names = weight, mean, squares, pairs = [f"__{out}_{n}" for n in ("weight", "mean", "squares", "pairs")]
    zero = F.lit(0.0)
    df = df.withColumns({weight: F.when(x.isNotNull(), 1.0).otherwise(0.0), mean: F.coalesce(x, zero), squares: zero, pairs: zero})
    for step in _steps(decay):
        aged = decay**step
        older = {n: F.lag(n, step, 0.0).over(w) for n in names}
        df = df.withColumns({f"{n}_old": c for n, c in older.items()})
        before, gap = F.lit(aged) * F.col(f"{weight}_old"), F.col(f"{mean}_old") - F.col(mean)
        share = F.coalesce(safe_div(before, F.col(weight) + before), zero)
        df = df.withColumns(
            {
                weight: F.col(weight) + before,
                mean: F.col(mean) + gap * share,
                squares: F.col(squares) + F.lit(aged) * F.col(f"{squares}_old") + F.col(weight) * share * gap * gap,
                pairs: F.col(pairs) + F.lit(aged) * F.lit(aged) * F.col(f"{pairs}_old") + F.col(weight) * before,
            }
        )
    variance = safe_div(F.col(squares) * F.col(weight), 2 * F.col(pairs))
    fresh = F.when(x.isNotNull(), F.sqrt(variance))
    df = df.withColumn(out, F.last(fresh, ignorenulls=True).over(running(keys, order)))
    return df.drop(*names, *(f"{n}_old" for n in names))


# --------------------------------------------------------------------------- rolling windows


@dataclass(frozen=True)
class Trailing:
    """Statistics of ``value`` over the last ``n`` rows: its sum as ``total``, its sample deviation as ``std``."""

    value: str
    n: int
    total: str | None = None
    std: str | None = None


def trailing(df: DataFrame, windows: list[Trailing], *, keys: list[str], order: str) -> DataFrame:
    """Add the columns of all ``windows``, NULL unless all ``n`` rows are non-null; they share their lag steps.

    Each window grows by the runs of 1, 2, 4, ... rows that its length is made of, the
    newest first, while the runs double.
    """
    keep_plain_rows(df.sparkSession)
    w = ordered(keys, order)
    longest = {v: max(t.n for t in windows if t.value == v) for v in dict.fromkeys(t.value for t in windows)}
    run = {v: (f"__{v}_run", f"__{v}_run_sq") for v in longest}
    own = {t: tuple(f"__{t.value}_{t.n}_{what}" for what in ("mean", "sq", "total")) for t in windows}
    made = {run[v][0]: F.col(v).cast("double") for v in longest} | {run[v][1]: F.when(F.col(v).isNotNull(), 0.0) for v in longest}
    df, half = df.withColumns(made), 1
    while half <= max(longest.values()):
        step = {}
        for t in windows:
            if not t.n & half:
                continue
            (total, squares), (mean, own_squares, own_total), newer = run[t.value], own[t], t.n & (half - 1)
            if not newer:
                step |= {mean: F.col(total) / float(half), own_squares: F.col(squares), own_total: F.col(total)}
                continue
            older = F.lag(total, newer).over(w)
            gap = older / float(half) - F.col(mean)
            step[own_total] = F.col(own_total) + older
            if t.std:
                step[mean] = F.col(mean) + gap * (half / (newer + half))
                step[own_squares] = F.col(own_squares) + F.lag(squares, newer).over(w) + gap * gap * (newer * half / (newer + half))
        for v in (v for v, n in longest.items() if 2 * half <= n):
            total, squares = run[v]
            older = F.lag(total, half).over(w)
            step[squares] = F.col(squares) + F.lag(squares, half).over(w) + (F.col(total) - older) * (F.col(total) - older) / (2.0 * half)
            step[total] = F.col(total) + older
        df, half = df.withColumns(step), 2 * half
    found = {t.total: F.col(own[t][2]) for t in windows if t.total}
    found |= {t.std: F.sqrt(F.col(own[t][1]) / float(t.n - 1)) if t.n > 1 else F.lit(None).cast("double") for t in windows if t.std}
    return df.withColumns(found).drop(*(c for names in (*run.values(), *own.values()) for c in names))


def rolling_std(df: DataFrame, value: str, n: int, *, keys: list[str], order: str, out: str | None = None) -> DataFrame:
    """Sample standard deviation over the last ``n`` rows; NULL unless all ``n`` are non-null."""
    return trailing(df, [Trailing(value, n, std=out or f"std_{n}")], keys=keys, order=order)


def rolling_sum(df: DataFrame, value: str, ns: list[int], *, keys: list[str], order: str, prefix: str = "sum_") -> DataFrame:
    """Sums over the last ``n`` rows for each ``n``; NULL unless all ``n`` are non-null."""
    return trailing(df, [Trailing(value, n, total=f"{prefix}{n}") for n in ns], keys=keys, order=order)
