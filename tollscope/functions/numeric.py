"""Ratios, monetary sums and correlation that safely handle empty, constant and very large input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName, as_column

# Relative differences within this tolerance are treated as floating-point noise.
RELATIVE_TOLERANCE = 1e-13


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    return F.coalesce(as_column(condition), F.lit(False))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null when ``denominator`` is zero."""
    return F.try_divide(100.0 * as_column(numerator), as_column(denominator))


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    return percent(as_column(after) - as_column(before), before)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_cents(dollars: ColumnOrName) -> Column:
    """Aggregate function: return the sum of dollar amounts in cents, or 0 if there are no values.

    Whole cents sum exactly in double precision, in any order, up to 90 trillion dollars. Fractional
    cents are summed separately, so they are not lost and add no rounding error to the whole-cent sum.
    """
    cents = as_column(dollars) * 100.0
    return coalesce_zero(F.sum(F.rint(cents)) + F.sum(cents - F.rint(cents)))


def to_dollars(cents: ColumnOrName) -> Column:
    return F.round(as_column(cents)) / 100.0


def sum_money(dollars: ColumnOrName) -> Column:
    """Aggregate function: return the sum of dollar amounts to the nearest cent, or 0 if there are no values."""
    return to_dollars(sum_cents(dollars))


def range_exceeds_tolerance(low: Column, high: Column) -> Column:
    return high - low > RELATIVE_TOLERANCE * F.greatest(F.abs(low), F.abs(high))


def has_variation(value: ColumnOrName) -> Column:
    """Aggregate function: return whether the values differ by more than ``RELATIVE_TOLERANCE``."""
    return range_exceeds_tolerance(F.min(value), F.max(value))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either series is constant.

    The built-in ``corr`` raises on a constant series in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    both_not_null = x.isNotNull() & y.isNotNull()
    correlation = F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )
    return F.when(
        has_variation(F.when(both_not_null, x))
        & has_variation(F.when(both_not_null, y)),
        correlation,
    )
