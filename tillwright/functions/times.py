"""Expressions for timestamps without a time zone. All are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schema import TIME


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast(TIME)


def truncate_to_day(column: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(column), "month")


def in_period(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is in ``[start, end)``. ``None`` means unbounded; null timestamps never match."""
    condition = F.col(column).isNotNull()
    if start is not None:
        condition &= F.col(column) >= timestamp_ntz_literal(start)
    if end is not None:
        condition &= F.col(column) < timestamp_ntz_literal(end)
    return condition


def month_overlaps(
    month_start: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether the month beginning on ``month_start`` overlaps ``[start, end)``."""
    overlaps = month_start.isNotNull()
    if start is not None:
        overlaps &= month_start >= F.to_date(
            F.lit(start.date().replace(day=1).isoformat())
        )
    if end is not None:
        overlaps &= month_start <= F.to_date(
            F.lit((end - timedelta(microseconds=1)).date().isoformat())
        )
    return overlaps


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS.ffffff``. ``date_format`` would shift times in the session zone's DST gaps."""
    text = timestamp.cast("string")
    separator = F.lit(".")
    fraction = F.rpad(F.split_part(text, separator, F.lit(2)), 6, "0")
    return F.concat(F.split_part(text, separator, F.lit(1)), separator, fraction)
