"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [to_column(column).alias(name) for name, column in columns.items()]


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null."""
    return reduce(operator.and_, map(isnotnull, columns))


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count, such as from an outer join or empty input, with 0."""
    return coalesce(count, lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    return coalesce(condition, lit(False))


def map_lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up `key` in a literal map, returning null if it is missing."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        to_column(key)
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, keeping its name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if there are none."""
    return coalesce_zero(F.sum(when(condition, to_column(column))))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
