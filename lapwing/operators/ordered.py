"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task, which is optimal unless a group is skewed.
Skewed groups are range-partitioned into slices instead. Each slice gets two summary rows that
aggregate the preceding and following slices, so evaluating the same window function on the slice
alone gives the same result as on the whole group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from lapwing.functions.columns import ColumnOrName, to_column
from lapwing.operators.frames import union_all
from lapwing.operators.skew import (
    SkewCondition,
    split_by_skew,
    estimate_group_sizes,
    spread,
)
from lapwing.settings import SHUFFLE_PARTITIONS
from lapwing.sources.scratch import materialize

# One of `F.sum`, `F.min` and `F.max`: aggregates that can merge their own partial results.
Aggregate = Callable[[ColumnOrName], Column]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
_BEFORE, _INSIDE, _AFTER = -1, 0, 1


class WindowFunction(NamedTuple):
    """A window function applied to `value`."""

    value: ColumnOrName
    over: Callable[[ColumnOrName, WindowSpec], Column]
    # Partial aggregate that reduces consecutive values to one equivalent, given their sort key.
    summary: Callable[[ColumnOrName, Column], Column]


def so_far(aggregate: Aggregate, value: ColumnOrName) -> WindowFunction:
    """Aggregate over the current row and all preceding rows."""
    return _build_running_aggregate(aggregate, value, Window.currentRow)


def aggregate_preceding(aggregate: Aggregate, value: ColumnOrName) -> WindowFunction:
    """Aggregate over all preceding rows; the result is null for the first row."""
    return _build_running_aggregate(aggregate, value, -1)


def overall(aggregate: Aggregate, value: ColumnOrName) -> WindowFunction:
    """Aggregate over the whole group."""
    return _build_running_aggregate(aggregate, value, _END)


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return so_far(F.sum, lit(1))


def previous_non_null(value: ColumnOrName) -> WindowFunction:
    """Return the previous non-null value. Wrap `value` in a struct to include nulls."""
    return _build_nearest_non_null("lag", max_by, value)


def next_non_null(value: ColumnOrName) -> WindowFunction:
    """Return the next non-null value. Wrap `value` in a struct to include nulls."""
    return _build_nearest_non_null("lead", min_by, value)


@dataclass(frozen=True, eq=False)
class Ordered:
    """A window partitioned by `group` and sorted by `order` (ascending, nulls first).

    `order` should produce few ties. `crowded` selects the skewed groups to slice, as returned by
    `detect_skewed_groups`, and defaults to all groups. `expected_rows` sizes the partitions in
    `apply`. These two settings affect only the execution plan, never the result.
    """

    group: Sequence[str]
    order: Sequence[ColumnOrName]
    crowded: SkewCondition = True
    expected_rows: int = 0

    @classmethod
    def sized_for(
        cls, group: Sequence[str], order: Sequence[ColumnOrName], *dfs: DataFrame
    ) -> "Ordered":
        """Create an instance with skew and row count estimated from the union of `dfs`."""
        return cls(group, order, *estimate_group_sizes(group, *dfs))

    def add(self, df: DataFrame, **columns: WindowFunction) -> DataFrame:
        """Add a column to `df` for each window function in `columns`."""
        if not columns:
            return df
        return union_all(
            (
                self._by_slice(subset_df, columns)
                if is_skewed
                else self._by_group(subset_df, columns)
            )
            for is_skewed, subset_df in split_by_skew(df, self.crowded).items()
        )

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, "Ordered"], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step, per-group `transform`, which must be insensitive to duplicate rows.

        Non-skewed groups are shuffled once for all steps. Skewed groups are processed separately
        and deduplicated first, since range partitioning cannot split identical rows across slices.
        """
        return union_all(
            transform(
                (
                    subset_df.distinct()
                    if is_skewed
                    else spread(subset_df, self.group, self.expected_rows)
                ),
                replace(self, crowded=is_skewed),
            )
            for is_skewed, subset_df in split_by_skew(df, self.crowded).items()
        )

    def _by_group(
        self, df: DataFrame, columns: Mapping[str, WindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*self.group).orderBy(*self.order)
        return df.withColumns(
            {name: func.over(func.value, window) for name, func in columns.items()}
        )

    def _by_slice(
        self, df: DataFrame, columns: Mapping[str, WindowFunction]
    ) -> DataFrame:
        values = {name: to_column(func.value) for name, func in columns.items()}
        # Materialize because recomputation could sample different range boundaries.
        sliced_df = materialize(
            df.repartitionByRange(*self.group, *self.order).withColumns(
                {**values, "_slice": spark_partition_id(), "_side": lit(_INSIDE)}
            )
        )
        sort_key = struct(*self.order)
        summaries = sliced_df.groupBy(*self.group, "_slice").agg(
            *(
                func.summary(name, sort_key).alias(name)
                for name, func in columns.items()
            )
        )

        def build_summary_rows(side: int, slice_order: Column) -> DataFrame:
            # This window has at most one row per partition of `sliced_df`.
            other_slices = (
                Window.partitionBy(*self.group)
                .orderBy(slice_order)
                .rowsBetween(_START, -1)
            )
            aggregates = {
                name: func.summary(name, col("_slice")).over(other_slices)
                for name, func in columns.items()
            }
            return summaries.withColumns({**aggregates, "_side": lit(side)})

        # Repartition by ID to give each slice its own partition; hashing would cause collisions.
        padded_df = union_all(
            [
                sliced_df,
                build_summary_rows(_BEFORE, asc("_slice")),
                build_summary_rows(_AFTER, desc("_slice")),
            ]
        ).repartitionById(SHUFFLE_PARTITIONS.get(df.sparkSession), "_slice")
        window = Window.partitionBy(*self.group, "_slice").orderBy("_side", *self.order)
        results = {name: func.over(name, window) for name, func in columns.items()}
        return (
            padded_df.withColumns(results)
            .where(col("_side") == _INSIDE)
            .drop("_slice", "_side")
        )


def _build_running_aggregate(
    aggregate: Aggregate, value: ColumnOrName, frame_end: int
) -> WindowFunction:
    return WindowFunction(
        value,
        lambda values, window: aggregate(values).over(
            window.rowsBetween(_START, frame_end)
        ),
        lambda values, sort_key: aggregate(values),
    )


def _build_nearest_non_null(
    function_name: str, aggregate_by: Callable[..., Column], value: ColumnOrName
) -> WindowFunction:
    # Call the SQL function by name because `F.lag` and `F.lead` have no ignore-nulls argument.
    offset = lit(1)
    default = lit(None)
    ignore_nulls = lit(True)

    def apply_window(values: ColumnOrName, window: WindowSpec) -> Column:
        return call_function(function_name, values, offset, default, ignore_nulls).over(
            window
        )

    def summarize(values: ColumnOrName, sort_key: Column) -> Column:
        return aggregate_by(values, when(isnotnull(values), sort_key))

    return WindowFunction(value, apply_window, summarize)
