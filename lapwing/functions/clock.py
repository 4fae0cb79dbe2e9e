"""Timestamp arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from lapwing.functions.columns import ColumnOrName, to_column

# Lengths of time in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
DAY = 24 * 60 * 60 * SECOND


def whole(micros: Column, unit: int) -> Column:
    """Microseconds rounded down (not towards zero) to a number of whole units."""
    return call_function("div", micros - pmod(micros, unit), lit(unit))


def micros_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return unix_micros(later) - unix_micros(earlier)


def millis_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return whole(micros_between(earlier, later), MILLISECOND)


def add_seconds(instant: ColumnOrName, seconds: ColumnOrName) -> Column:
    """The instant moved on by an exact decimal number of seconds."""
    return timestamp_micros(
        unix_micros(instant) + (to_column(seconds) * SECOND).cast("bigint")
    )


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(whole(unix_micros(instant), DAY).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """The first day of the instant's UTC month."""
    return trunc(utc_date(instant), "month")


def format_year_month(day: ColumnOrName) -> Column:
    """A date's month written as YYYY-MM."""
    return format_string("%04d-%02d", year(day), month(day))
