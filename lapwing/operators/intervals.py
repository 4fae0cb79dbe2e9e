"""Point-in-interval joins that avoid comparing every interval with every point.

Joining on the group key alone costs intervals x points, which is quadratic in a skewed session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnotnull,
    when,
)

from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered, next_non_null, so_far
from lapwing.operators.skew import SkewCondition, join_lookup


def join_events(
    windows: DataFrame, events: DataFrame, key: str, type_col: str
) -> DataFrame:
    """Left-join time windows to the event types they contain; a type may match more than once.

    `windows` has `window_start` (inclusive) and `window_end` (exclusive), and `events` has `date`.
    A null in any of the three matches nothing.

    Events are bucketed at 16 levels, one per hex digit of the microsecond timestamp, and each
    bucket keeps only its first and last event. A window is looked up at the level of the most
    significant digit in which its bounds differ. At that level it starts and ends in different
    buckets, so it contains an event if and only if it contains some bucket's first or last event.
    The candidate buckets share all higher digits, so the lookup is an equi-join that matches at
    most 16 buckets per event type, regardless of window length or event density.
    """
    buckets = (
        events.where("date IS NOT NULL")
        .selectExpr(
            f"{key} AS _key", type_col, "date", "explode(sequence(1, 16)) AS _digit"
        )
        .withColumn("_cell", expr("unix_micros(date) >>> (4 * _digit - 4)"))
        .groupBy("_key", type_col, "_digit", "_cell")
        .agg(*alias_columns(_first=F.min("date"), _last=F.max("date")))
    )
    differing_digit = expr(
        "length(hex(unix_micros(window_start) ^ unix_micros(window_end)))"
    )
    join_condition = expr(f"""{key} = _key AND _differing_digit = _digit
            AND unix_micros(window_start) >>> (4 * _differing_digit - 4) >>> 4 = _cell >>> 4
            AND (window_start <= _first AND _first < window_end
                 OR window_start <= _last AND _last < window_end)""")
    return (
        windows.withColumn("_differing_digit", differing_digit)
        .join(buckets, join_condition, "left")
        .drop("_differing_digit", "_key", "_digit", "_cell", "_first", "_last")
    )


def count_points_in_intervals(
    intervals: DataFrame,
    points: DataFrame,
    group: Sequence[str],
    skew_condition: SkewCondition,
) -> DataFrame:
    """Return distinct `intervals` with the `point_count` and `first_point` of the points in each.

    `intervals` has `start` (inclusive) and `end` (exclusive), and `points` has `at`, all of the
    same type. Nulls and inverted intervals match nothing. `skew_condition` selects skewed groups.

    Uses a sweep line over the sorted bounds and points. An interval's count is the difference
    between the cumulative point counts at its two bounds.
    """
    bounds = intervals.withColumn("at", explode(array("start", "end")))
    counts_by_position = (
        points.where("at IS NOT NULL")
        .groupBy(*group, "at")
        .agg(count("*").alias("_points"))
    )
    # `_points` is null for bounds, so they sort before points at the same position.
    order = [
        "at",
        "_points",
        *(name for name in intervals.columns if name not in group),
    ]
    cumulative_df = Ordered(group, order, skew_condition).add(
        union_all([bounds, counts_by_position]),
        _passed=so_far(F.sum, coalesce_zero("_points")),
        _next=next_non_null(when(isnotnull("_points"), col("at"))),
    )
    point_count = coalesce_zero(
        when(col("start") < col("end"), F.max("_passed") - F.min("_passed"))
    )
    return (
        cumulative_df.where("_points IS NULL")
        .groupBy(*intervals.columns)
        .agg(
            *alias_columns(
                point_count=point_count,
                first_point=when(point_count > 0, F.min("_next")),
            )
        )
    )


def get_max_covering_value(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the maximum value of the ranges containing each integer point, if there are any.

    `ranges` has three columns: the inclusive lower and upper bounds, and the value. Each range is
    indexed by the common bit prefix of its bounds, as in a relational interval tree, and each point
    probes all of its own prefixes. This makes the lookup an equi-join regardless of range width.
    """
    (point_col,), (lower_col, upper_col, value_col) = points.columns, ranges.columns

    def bit_prefix(col_name: str) -> Column:
        return expr(f"IF(_free_bits < 64, shiftright({col_name}, _free_bits), 0)")

    indexed_ranges = (
        ranges.where(col(lower_col) <= col(upper_col))
        .groupBy(lower_col, upper_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_free_bits", expr(f"length(bin({lower_col} ^ {upper_col}))"))
        .withColumn("_prefix", bit_prefix(lower_col))
    )
    probes = points.withColumn("_free_bits", expr("explode(sequence(1, 64))"))
    # Ranges use few of the 64 prefix lengths, so drop the other probes before the shuffle.
    probes = probes.join(
        broadcast(indexed_ranges.select("_free_bits").distinct()), "_free_bits"
    )
    return (
        join_lookup(
            probes.withColumn("_prefix", bit_prefix(point_col)),
            indexed_ranges,
            ["_prefix", "_free_bits"],
        )
        .where(col(point_col).between(col(lower_col), col(upper_col)))
        .groupBy(point_col)
        .agg(F.max(value_col).alias(value_col))
    )
