"""Lenient parsing of the order-line times and the calendar attributes derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of the order and shipping times: month/day/year hour:minute, where month, day and
# hour have one or two digits and minutes two, as in 1/4/2020 4:09.
ORDER_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def lenient_timestamp(col: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` text to a zone-free timestamp.

    NULL, text of another shape and impossible dates or times (2/30/2021, hour 24) become NULL and
    the row stays. The parts are assembled directly, so the result does not depend on the session
    time zone. They are cut out by position, as splitting by an expression takes several times as long.
    """
    text = F.col(col) if isinstance(col, str) else col
    year_and_clock = F.substring_index(text, "/", -1)
    stamp = F.try_make_timestamp_ntz(
        F.substring(year_and_clock, 1, 4).cast("int"),
        F.substring_index(text, "/", 1).cast("int"),
        F.substring_index(F.substring_index(text, "/", 2), "/", -1).cast("int"),
        F.substring_index(F.substring(year_and_clock, 6, 5), ":", 1).cast("int"),
        F.substring(text, -2, 2).cast("int"),
        F.lit(0),
    )
    return F.when(text.rlike(ORDER_TIME_PATTERN), stamp)


def date_key(day: Column) -> Column:
    """The calendar key yyyymmdd as an int."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_of_week_sunday_zero(day: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(day) - 1).cast("int")


def month_name(day: Column) -> Column:
    """English full month name, unpadded ('January')."""
    return F.date_format(day, "MMMM")


def day_name(day: Column) -> Column:
    """English full weekday name ('Sunday')."""
    return F.date_format(day, "EEEE")
