"""Column expressions shared by the operators."""

from trendfold.functions.dates import business_month_end, strict_iso_date
from trendfold.functions.numeric import (
    nan_to_null,
    position_from_trend,
    safe_div,
    sample_kurtosis,
    sample_skewness,
)

__all__ = [
    "business_month_end",
    "nan_to_null",
    "position_from_trend",
    "safe_div",
    "sample_kurtosis",
    "sample_skewness",
    "strict_iso_date",
]
