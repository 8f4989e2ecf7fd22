"""Classifier features: horizon volatilities, normalised returns, trend labels and the feature table.

All features live on the calendar clock, so a missing day voids every
rolling window that contains it.  Horizons are named in trading days.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfold.functions.numeric import safe_div
from trendfold.operators.windows import Trailing, ordered, trailing

KEYS = ["asset"]
# Trading-day horizons of the normalised-return features (the 1-day figure uses a 2-row std).
HORIZONS = (21, 63, 126, 252)
FEATURES = ["nr_1", "nr_21", "nr_63", "nr_126", "nr_252"]


def horizon_volatility(clock: DataFrame, *, sums: bool = False) -> DataFrame:
    """``vol_1`` = 2-row sample std; ``vol_n`` = n-row sample std * sqrt(n) for each horizon, with ``sum_n`` if wanted."""
    windows = [Trailing("ret", 2, std="vol_1"), *(Trailing("ret", n, total=f"sum_{n}" if sums else None, std=f"vol_{n}") for n in HORIZONS)]
    out = trailing(clock, windows, keys=KEYS, order="date")
    return out.withColumns({f"vol_{n}": F.col(f"vol_{n}") * math.sqrt(n) for n in HORIZONS})


def normalized_returns(clock: DataFrame) -> DataFrame:
    """``nr_1 = ret / vol_1`` and ``nr_n = sum_n / vol_n``; NULL on a NULL side or a zero divisor."""
    out = horizon_volatility(clock, sums=True).withColumn("nr_1", safe_div(F.col("ret"), F.col("vol_1")))
    return out.withColumns({f"nr_{n}": safe_div(F.col(f"sum_{n}"), F.col(f"vol_{n}")) for n in HORIZONS})


def trend_label(signals: DataFrame) -> DataFrame:
    """``label`` = 1 if trend > 0, -1 if trend <= 0, NULL if trend is NULL; ``label_as_written`` maps NULL to -1."""
    t = F.col("trend")
    return signals.withColumn("label", F.when(t > 0, F.lit(1)).when(t <= 0, F.lit(-1))).withColumn(
        "label_as_written", F.when(t > 0, F.lit(1)).otherwise(F.lit(-1))
    )


def feature_table(frame: DataFrame) -> DataFrame:
    """Complete classifier rows: five normalised returns and the next calendar-clock row's trend label.

    ``frame`` is a calendar-clock frame carrying ``trend`` on observation rows
    (NULL elsewhere), as produced by the signal operators.
    """
    out = normalized_returns(frame)
    t = F.col("trend")
    label_today = F.when(t > 0, F.lit(1)).when(t <= 0, F.lit(-1))
    out = out.withColumn("__label", label_today).withColumn(
        "label", F.lead("__label", 1).over(ordered(KEYS, "date"))
    )
    cols = ["ret", *FEATURES, "label"]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return out.where(cond).select("asset", "date", *cols)
