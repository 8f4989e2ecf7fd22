"""Date expressions: strict parsing of delivered date strings and business-month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly ten characters: four ASCII digits, dash, two digits, dash, two digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` strictly; anything else gives NULL.

    A value passes only when it is exactly ten characters of the form
    ``dddd-dd-dd`` (no spaces, no time part, two-digit month and day) and names
    a real Gregorian day, so ``2014-02-30`` and ``2014-5-1`` are rejected.
    """
    s = _col(c)
    return F.when(s.rlike(ISO_DAY_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def business_month_end(c: str | Column) -> Column:
    """Business-month label of a date: the last Monday-to-Friday day of its month.

    Holidays are ignored.  A weekend date that falls after its month's label
    (for example Saturday 2020-02-29, label Friday 2020-02-28) belongs to the
    next month's label.
    """
    d = _col(c)

    def label(x: Column) -> Column:
        last = F.last_day(x)
        # weekday(): Monday = 0 ... Sunday = 6; step back over Saturday and Sunday.
        return F.date_sub(last, F.greatest(F.weekday(last) - F.lit(4), F.lit(0)))

    this_month = label(d)
    next_month = label(F.add_months(F.trunc(d, "month"), 1))
    return F.when(d <= this_month, this_month).otherwise(next_month)
