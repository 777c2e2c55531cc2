"""Column expressions shared by the warehouse jobs. All are built-in Spark expressions."""

from starloom.functions.numeric import (
    exact_mean,
    exact_sum,
    rounded_ratio,
    to_decimal,
)
from starloom.functions.timeparse import (
    date_key,
    day_name,
    day_of_week_sunday_zero,
    lenient_timestamp,
    month_name,
)
from starloom.functions.names import normalize_header, normalize_header_column

__all__ = [
    "exact_mean",
    "exact_sum",
    "rounded_ratio",
    "to_decimal",
    "date_key",
    "day_name",
    "day_of_week_sunday_zero",
    "lenient_timestamp",
    "month_name",
    "normalize_header",
    "normalize_header_column",
]
