"""Exact percentiles and ranks of decimal values, computed from value counts.

Durations have millisecond precision, so their cardinality per group stays bounded as the data
grows. Pre-aggregating them into counts map-side keeps skewed groups small.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from lapwing.functions.columns import alias_columns
from lapwing.operators.frames import union_all
from lapwing.operators.skew import GroupSizes, split_by_skew, join_lookup, spread
from lapwing.sources.scratch import materialize


def value_counts(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    sizes: GroupSizes | None = None,
    **extra_aggregates: Column,
) -> DataFrame:
    """Return one row per group and non-null value, with `occurrences` and `extra_aggregates`.

    `rows_up_to` is the group's cumulative row count, including this value. Group the result by
    `group` again, which needs no further shuffle, and aggregate it with `percentile` or `median`.

    With many groups, there can be nearly as many counts as input rows. Pass `sizes`, estimated on
    `value_col` alone, to keep partition sizes bounded: only the few skewed values are then
    aggregated before the shuffle.
    """
    key = [*group, value_col]
    aggregates = alias_columns(occurrences=count("*"), **extra_aggregates)
    if sizes is None:
        counts = df.groupBy(*key).agg(*aggregates)
    else:
        counts = union_all(
            (subset_df if is_skewed else spread(subset_df, key, sizes.rows))
            .groupBy(*key)
            .agg(*aggregates)
            for is_skewed, subset_df in split_by_skew(df, sizes.crowded).items()
        )
        counts = spread(counts, group, sizes.rows)
    window = Window.partitionBy(*group).orderBy(value_col)

    def cumulative_count(frame_end: int) -> Column:
        return F.sum("occurrences").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return counts.where(isnotnull(value_col)).withColumns(
        {
            "rows_up_to": cumulative_count(Window.currentRow),
            "group_rows": cumulative_count(Window.unboundedFollowing),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `value_counts` output into an exact percentile, using linear interpolation."""
    # Zero-based positions in the sorted group, scaled by 100.
    target_position = (col("group_rows") - 1) * percent
    last_position = (col("rows_up_to") - 1) * 100
    lower = F.min(when(last_position > target_position - 100, col(value_col)))
    upper = F.min(when(last_position >= target_position, col(value_col)))
    fraction = F.max(target_position % 100).cast("decimal(2,0)") * Decimal("0.01")
    return lower + (upper - lower) * fraction


def median(value_col: str) -> Column:
    return percentile(value_col, 50)


def with_rank(
    df: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a lower `value_col`."""
    df = materialize(df)
    join_key = struct(*group, value_col).alias("_place")
    rank = (col("rows_up_to") - col("occurrences") + 1).cast("int")
    ranks = value_counts(df, group, value_col).select(join_key, rank.alias(output_col))
    return join_lookup(df.select("*", join_key), ranks, ["_place"], "left").drop(
        "_place"
    )
