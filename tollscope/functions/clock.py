"""Date and time expressions for timezone-naive timestamps.

Taxi meters record local time without a time zone. ``date_trunc``, ``date_format`` and ``timestampdiff``
convert such timestamps through the session time zone, which shifts values in a daylight saving time
(DST) gap, so this module does not apply them to trip timestamps.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName, as_column
from tollscope.settings import Period

SATURDAY = 5

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def is_in_period(timestamp: ColumnOrName, period: Period) -> Column:
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_ntz_literal(period.first)) & (
        timestamp < timestamp_ntz_literal(period.last + timedelta(days=1))
    )


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(as_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential calendar month index for computing differences in months."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    return as_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    return F.weekday(timestamp) >= SATURDAY


def day_name(weekday: ColumnOrName) -> Column:
    """Return the day name, from ``Monday`` (0) to ``Sunday`` (6)."""
    return F.get(F.lit(list(DAY_NAMES)), as_column(weekday))


def short_month_name(month: ColumnOrName) -> Column:
    """Return the abbreviated month name, from ``Jan`` (1) to ``Dec`` (12)."""
    return F.date_format(_mid_month_date(month), "MMM")


def month_name(month: ColumnOrName) -> Column:
    """Return the full month name, from ``January`` (1) to ``December`` (12)."""
    return F.date_format(_mid_month_date(month), "MMMM")


def _mid_month_date(month: ColumnOrName) -> Column:
    return F.make_date(F.lit(2000), month, F.lit(15))
