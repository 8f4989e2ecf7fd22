"""Column expressions over word arrays, evaluated by Spark without user functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column, pattern: str = WORD) -> Column:
    """The matches of ``pattern`` in order; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def word_windows(words: Column, size: int) -> Column:
    """64-bit hash of every run of ``size`` neighbouring words, by start; empty if there are fewer."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, size)))


def covered(starts: Column, size: int) -> Column:
    """How many positions the runs of ``size`` beginning at the ascending ``starts`` cover together."""
    steps = F.transform(
        starts, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - at, F.lit(size))).cast("long")
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def repeated_positions(hashes: Column) -> Column:
    """Ascending positions of the values that occur more than once in an array; linearithmic in its length."""

    def neighbours(ranked: Column) -> Column:
        twice = F.filter(
            ranked,
            lambda x, i: F.get(ranked, i + 1)["h"].eqNullSafe(x["h"]) | F.get(ranked, i - 1)["h"].eqNullSafe(x["h"]),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ranked, neighbours)).otherwise(
        F.array().cast("array<int>")
    )
