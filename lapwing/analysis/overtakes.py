"""Overtake counts, computed without enumerating pairs of cars."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from lapwing.domain import CAR, SESSION_LAP_KEY, FLAG_COLUMNS, LAP_KEY
from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.functions.laps import is_neutralised
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import (
    Ordered,
    WindowFunction,
    next_non_null,
    overall,
    row_number,
    so_far,
)
from lapwing.operators.skew import spread
from lapwing.registry import job
from lapwing.settings import SKEW_THRESHOLD_ROWS
from lapwing.sources.scratch import materialize

# Lap types in ascending precedence. An overtake takes the higher of the two cars' lap types.
OVERTAKE_TYPES = ["track", "neutralised", "pit"]

# Each lap explodes into one row per level. Estimated levels for a normal field and a skewed field's pack.
_DEFAULT_LEVELS = 4
_PACK_LEVELS = 16
_NEXT_LAP_ORDER = ["next_start", "driver_number"]


@job
def race_overtakes(spark: SparkSession, source: Source) -> DataFrame:
    """Count each driver's overtakes made and conceded: on track, by pit stop and under safety cars.

    An overtake is an inversion in the running order between consecutive lap starts. As in merge
    sort, the field is recursively halved by position, so each pair is split at exactly one level.
    At that level, a running count in next-lap order gives the number of cars passed in the other
    half, so the cost is O(n log n) for n cars.
    """
    timing = Timing.of(spark, source).races()
    laps = timing.lap_order.add(
        timing.laps("date_start", "is_pit_out_lap", *FLAG_COLUMNS).where(
            "date_start IS NOT NULL"
        ),
        next=next_non_null(struct("lap_number", "date_start", "is_pit_out_lap")),
    )
    lap_type = (
        when(expr("NOT next.lap_number - 1 <=> lap_number"), None)
        .when(
            expr("is_pit_out_lap OR next.is_pit_out_lap"), OVERTAKE_TYPES.index("pit")
        )
        .when(is_neutralised(), OVERTAKE_TYPES.index("neutralised"))
        .otherwise(OVERTAKE_TYPES.index("track"))
    )
    starts = laps.select(
        *LAP_KEY,
        "date_start",
        *alias_columns(next_start="next.date_start", kind=lap_type),
    )
    by_field = Ordered.sized_for(
        SESSION_LAP_KEY, ["date_start", "driver_number"], timing.raw["laps"]
    )
    by_field = replace(by_field, expected_rows=by_field.expected_rows * _DEFAULT_LEVELS)
    level_counts = by_field.apply(starts, _compute_counts_by_level)
    is_behind = col("is_behind")
    type_indices = range(len(OVERTAKE_TYPES))

    def sum_overtakes(
        overtake_type: str, in_half: Column, count_template: str
    ) -> Column:
        def count_for_rival_type(type_index: int) -> Column:
            is_match = in_half & (
                greatest("kind", lit(type_index)) == OVERTAKE_TYPES.index(overtake_type)
            )
            return when(
                is_match & isnotnull("kind"), expr(count_template.format(type_index))
            ).otherwise(0)

        return coalesce_zero(F.sum(sum(map(count_for_rival_type, type_indices))))

    totals = {}
    for name in ("track", "pit", "neutralised"):
        totals[f"{name}_passes"] = sum_overtakes(
            name, is_behind, "were_ahead_{0} - stayed_ahead_{0}"
        )
        totals[f"{name}_losses"] = sum_overtakes(name, ~is_behind, "came_past_{0}")
    return level_counts.groupBy(*CAR).agg(*alias_columns(**totals))


def _compute_counts_by_level(starts: DataFrame, by_field: Ordered) -> DataFrame:
    """Return one row per lap and level, with running counts for both halves of its block.

    A skewed field is bucketed into packs of adjacent positions. Levels within a pack are exploded
    inside its task, so only the few higher levels are shuffled as separate rows.
    """
    ranked = by_field.add(starts, position=row_number(), cars=overall(F.sum, lit(1)))
    block_window = Ordered(
        [*SESSION_LAP_KEY, "level", "block"], _NEXT_LAP_ORDER, crowded=False
    )
    if not by_field.crowded:
        return _add_running_counts(_assign_block_halves(ranked), block_window)

    skew_threshold = SKEW_THRESHOLD_ROWS.get(starts.sparkSession)
    level = col("level")
    pack_bits = (skew_threshold // _PACK_LEVELS).bit_length()
    ranked = materialize(ranked.drop("date_start"))
    packs = ranked.withColumn("pack", shiftright(col("position") - 1, pack_bits))
    packs = spread(packs, [*SESSION_LAP_KEY, "pack"], ranked.count() * _PACK_LEVELS)
    intra_pack_window = replace(block_window, group=[*block_window.group, "pack"])
    cross_pack_window = replace(
        block_window, crowded=level >= skew_threshold.bit_length() - 1
    )
    return union_all(
        [
            _add_running_counts(
                _assign_block_halves(packs).where(level < pack_bits), intra_pack_window
            ).drop("pack"),
            _add_running_counts(
                _assign_block_halves(ranked).where(level >= pack_bits),
                cross_pack_window,
            ),
        ]
    )


def _assign_block_halves(ranked: DataFrame) -> DataFrame:
    return (
        ranked.withColumn(
            "level", expr("explode(sequence(0, length(bin(cars - 1)) - 1))")
        )
        .withColumn("block", expr("shiftright(position - 1, level + 1)"))
        .withColumn("is_behind", expr("getbit(position - 1, level) = 1"))
    )


def _add_running_counts(block_halves: DataFrame, block_window: Ordered) -> DataFrame:
    def count_by_type(prefix: str, frame, in_half: Column) -> dict[str, WindowFunction]:
        return {
            f"{prefix}_{type_index}": frame(
                F.sum, (in_half & col("kind").eqNullSafe(type_index)).cast("int")
            )
            for type_index in range(len(OVERTAKE_TYPES))
        }

    is_behind = col("is_behind")
    return block_window.add(
        block_halves,
        **count_by_type("came_past", so_far, is_behind),
        **count_by_type("stayed_ahead", so_far, ~is_behind),
        **count_by_type("were_ahead", overall, ~is_behind),
    )
