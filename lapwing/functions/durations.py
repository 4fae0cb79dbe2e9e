"""Exact arithmetic on durations, which are published as seconds with three decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, nullifzero, when

from lapwing.functions.columns import ColumnOrName, to_column, safe_divide

SECONDS_TYPE = "decimal(10,3)"
TOTAL_SECONDS_TYPE = "decimal(18,3)"
MEDIAN_SECONDS_TYPE = "decimal(11,4)"
# The longest duration that `SECONDS_TYPE` can hold.
MAX_SECONDS = 9_999_999.999


def to_millis(duration: ColumnOrName) -> Column:
    """Convert decimal seconds to integer milliseconds."""
    return (to_column(duration) * 1000).cast("bigint")


def seconds(milliseconds: ColumnOrName) -> Column:
    """Convert integer milliseconds to decimal seconds."""
    return (to_column(milliseconds) * Decimal("0.001")).cast(SECONDS_TYPE)


def raw_to_millis(column: str) -> Column:
    """Convert a raw duration (seconds as a double) to integer milliseconds, rounding half-up.

    Casting a double to a decimal goes through a string, which costs more than shuffling the row,
    so only values that are not already whole milliseconds use that cast.
    """
    return expr(f"""IF(rint({column} * 1000) / 1000 - {column} = 0,
               bigint(rint({column} * 1000)),
               bigint(CAST({column} AS {SECONDS_TYPE}) * 1000))""")


def positive_or_null(duration: ColumnOrName) -> Column:
    """Return the duration if it is positive, otherwise null."""
    duration = to_column(duration)
    return when(duration > 0, duration)


def min_positive(duration: ColumnOrName) -> Column:
    """Return the group's minimum positive duration, or null if there is none."""
    return F.min(positive_or_null(duration))


def unrounded_mean(duration: ColumnOrName) -> Column:
    """Compute the mean from the exact sum and count, since `avg` rounds decimals to seven places."""
    return safe_divide(F.sum(duration), F.count(duration))


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null if `count` is zero.

    This avoids double rounding: decimal division rounds to its own scale first, which is off by a
    millisecond when the mean of a large group is just below a rounding midpoint.
    """
    total, count = to_column(total), to_column(count)
    adjusted_numerator = total * 2000 + when(total < 0, -count).otherwise(count)
    return seconds(call_function("div", adjusted_numerator, nullifzero(count * 2)))
