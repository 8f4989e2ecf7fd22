"""Chronological splits, walk-forward folds and fold-local feature scaling.

Folds are expressed as rows ``(asset, fold, date, role)`` generated from each
row's position: a row joins fold ``f`` as ``train`` when it precedes the fold's
test block and as ``test`` inside it.  Scaling statistics are aggregated over
the train rows of each ``(asset, fold)`` only, so test rows can never leak
into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendfold.operators.features import FEATURES

KEYS = ["asset"]
TRAIN_SHARE = 0.9
N_FOLDS = 8


def with_positions(df: DataFrame, *, keys: list[str] | None = None) -> DataFrame:
    """Add ``pos`` (0-based row in date order) and ``n`` (rows) per series."""
    keys = keys or KEYS
    w = Window.partitionBy(*keys).orderBy("date")
    return df.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )


def chronological_split(features: DataFrame, *, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Per asset, the first ``floor(train_share * n)`` rows are ``train`` and the rest ``test``."""
    pos = with_positions(features)
    # n * 9 // 10 in integers: floor(0.9 n) without floating error.
    num, den = _ratio(train_share)
    n_train = F.floor(F.col("n") * F.lit(num) / F.lit(den))
    return pos.withColumn("split", F.when(F.col("pos") < n_train, F.lit("train")).otherwise(F.lit("test")))


def _ratio(share: float) -> tuple[int, int]:
    from fractions import Fraction

    frac = Fraction(share).limit_denominator(1000)
    return frac.numerator, frac.denominator


def walk_forward_folds(train: DataFrame, *, n_folds: int = N_FOLDS) -> DataFrame:
    """Expanding-window folds over each asset's train rows.

    With ``n`` rows and ``t = n // (n_folds + 1)``, fold ``f`` tests positions
    ``n - (n_folds - f) t .. n - (n_folds - 1 - f) t - 1`` and trains on every
    earlier row.  Rows after the test block are not in the fold.
    """
    pos = with_positions(train.drop("pos", "n") if "pos" in train.columns else train)
    t = F.floor(F.col("n") / F.lit(n_folds + 1))
    folds = pos.withColumn("t", t).where(F.col("t") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    )
    start = F.col("n") - (F.lit(n_folds) - F.col("fold")) * F.col("t")
    end = start + F.col("t")
    role = F.when(F.col("pos") < start, F.lit("train")).when(F.col("pos") < end, F.lit("test"))
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).drop("t")


def fold_scale(folded: DataFrame, *, method: str = "standard", features: list[str] | None = None, group: list[str] | None = None) -> DataFrame:
    """Scale features per ``group`` (default ``asset, fold``) with statistics of its ``train`` rows.

    ``standard``: ``(f - mean) / pop_std``; ``minmax``: ``(f - min) / (max - min)``.
    A zero spread gives NULL.  Statistics are window aggregates over the
    group's train rows, so no join is needed and test rows never enter them.
    """
    features = features or FEATURES
    group = group or ["asset", "fold"]
    w = Window.partitionBy(*group)
    is_train = F.col("role") == "train"
    out = folded
    for f in features:
        x = F.when(is_train, F.col(f))
        suffix = f.split("_", 1)[1]
        if method == "standard":
            mean = F.avg(x).over(w)
            std = F.stddev_pop(x).over(w)
            out = out.withColumn(f"z_{suffix}", F.when(std != 0, (F.col(f) - mean) / std))
        elif method == "minmax":
            lo = F.min(x).over(w)
            hi = F.max(x).over(w)
            out = out.withColumn(f"m_{suffix}", F.when(hi != lo, (F.col(f) - lo) / (hi - lo)))
        else:
            raise ValueError(f"unknown scaling {method!r}")
    return out


SEQUENCE_STEPS = 63


def sequence_windows(series: DataFrame, *, keys: list[str] | None = None, value: str = "x_t", steps: int = SEQUENCE_STEPS) -> DataFrame:
    """Per series, each position ``i >= steps`` with the previous ``steps`` values as ``x`` and value ``i`` as ``y``.

    NULL values stay NULL elements of ``x`` (they are collected inside a
    struct, which ``collect_list`` keeps).  The window holds ``steps`` rows, so
    the cost per output row is the size of the output row.
    """
    keys = keys or ["asset", "split"]
    w = Window.partitionBy(*keys).orderBy("date")
    frame = w.rowsBetween(-steps, -1)
    cells = F.collect_list(F.struct(F.col(value).alias("v"))).over(frame)
    out = series.withColumn("__pos", F.row_number().over(w) - 1).withColumn("__cells", cells)
    return out.where(F.col("__pos") >= steps).select(
        *keys, "date", F.transform("__cells", lambda c: c["v"]).alias("x"), F.col(value).alias("y")
    )
