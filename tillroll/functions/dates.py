"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order_date text: a calendar date, optionally followed by a
# 24-hour time of day. Anything else (other shapes, padding) is not a date.
ORDER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_order_date(text: Column) -> Column:
    """Date named by ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text, else null.

    Impossible dates and times (2023-02-30, 24:00:00) give null rather than
    an error, and the time of day is dropped.
    """
    stamp = (
        F.when(F.length(text) == 10, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
        .otherwise(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    )
    return F.when(text.rlike(ORDER_DATE_PATTERN), F.to_date(stamp))


def weekday_name(day: Column) -> Column:
    """Full English day name, Monday to Sunday."""
    return F.date_format(day, "EEEE")


def calendar_parts(day: Column) -> list[Column]:
    """day, month, year and weekday columns of a date."""
    return [
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        weekday_name(day).alias("weekday"),
    ]
