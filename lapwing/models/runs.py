"""Split laps into runs between pit stops, derive tyre age and identify representative pace laps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    lit,
    median,
    min_by,
    when,
)

from lapwing.domain import FLAG_COLUMNS, PUBLISHED_COMPOUNDS, RUN_KEY
from lapwing.functions.columns import ColumnOrName, alias_columns
from lapwing.functions.durations import (
    MEDIAN_SECONDS_TYPE,
    to_millis,
    positive_or_null,
    unrounded_mean,
)
from lapwing.functions.laps import is_neutralised
from lapwing.models.timing import Timing
from lapwing.operators.ordered import (
    WindowFunction,
    next_non_null,
    overall,
    row_number,
    so_far,
)

# A clean lap slower than this percentage of the car's best time was not driven at full pace.
PACE_LIMIT_PERCENT = 107
# With fewer pace laps on a set of tyres, lap times reflect traffic more than tyre wear.
MIN_PACE_LAPS_IN_RUN = 5


def get_laps_with_runs(timing: Timing, *columns: str) -> DataFrame:
    """Return laps with `is_pit_out_lap`, the requested lap `columns`, `run_number` and `tyre_age`.

    A car's first lap starts run 1, and each later pit-out lap starts a new run. Tyre age counts the
    laps present in the run, from 1. `is_in_lap` is true if lap `lap_number + 1` is a pit-out lap.
    """
    return _assign_run_numbers(timing, _index_laps(timing, *columns))


def get_laps_with_pace(timing: Timing, *columns: str) -> DataFrame:
    """Extend `get_laps_with_runs` with lap and pit times, tyre, flags, `columns` and `is_pace_lap`.

    A clean lap is timed, is not lap 1, and includes neither a pit visit nor a safety car.
    A pace lap is a clean lap within `PACE_LIMIT_PERCENT` of the car's `best_clean_time`.
    """
    laps = _index_laps(
        timing, "lap_duration", "compound", "pit_duration", *FLAG_COLUMNS, *columns
    )
    has_pit_visit = col("is_pit_out_lap") | col("is_in_lap") | isnotnull("pit_duration")
    is_clean = (
        expr("lap_number > 1 AND lap_duration > 0") & ~has_pit_visit & ~is_neutralised()
    )
    laps = laps.withColumn("clean_time", when(is_clean, col("lap_duration")))
    laps = _assign_run_numbers(
        timing, laps, best_clean_time=overall(F.min, "clean_time")
    )
    is_pace_lap = expr(
        f"coalesce(clean_time * 100 <= best_clean_time * {PACE_LIMIT_PERCENT}, false)"
    )
    return laps.withColumn("is_pace_lap", is_pace_lap).drop("clean_time")


def median_pace(duration: ColumnOrName = "lap_duration") -> Column:
    """Return an aggregate for the exact median time of one car's pace laps.

    Spark's median keeps one count per distinct value. Cardinality is low here, because a car's
    pace laps are within 7% of each other and timed in whole milliseconds.
    """
    return (median(to_millis(duration)) / 1000).cast(MEDIAN_SECONDS_TYPE)


def summarise_runs(laps: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Aggregate `get_laps_with_runs` by run: lap range, modal compound and `extra_aggregates`."""
    return laps.groupBy(*RUN_KEY).agg(
        *alias_columns(
            first_lap=F.min("lap_number"),
            last_lap=F.max("lap_number"),
            lap_count=count("*").cast("int"),
            compound=_most_frequent_compound(),
            **extra_aggregates,
        )
    )


def run_time_aggregates() -> dict[str, Column]:
    """Return `summarise_runs` aggregates for the preceding pit stop and flying lap times."""
    flying_lap_duration = when(~col("is_pit_out_lap"), positive_or_null("lap_duration"))
    return {
        "pit_duration": min_by("pit_duration", "lap_number"),
        "timed_laps": count(flying_lap_duration).cast("int"),
        "best_lap_seconds": F.min(flying_lap_duration),
        "mean_lap_seconds": unrounded_mean(flying_lap_duration),
    }


def _most_frequent_compound() -> Column:
    """Aggregate the modal compound; ties go alphabetically. Six counts are much faster than `mode`."""
    compounds = sorted(PUBLISHED_COMPOUNDS)
    counts = array(*(expr(f"count_if(compound = '{name}')") for name in compounds))
    return element_at(
        lit(compounds), array_position(counts, array_max(counts)).cast("int")
    )


def _index_laps(timing: Timing, *columns: str) -> DataFrame:
    indexed_laps = timing.lap_order.add(
        timing.laps("is_pit_out_lap", *columns),
        place=row_number(),
        next_pit_out=next_non_null(expr("IF(is_pit_out_lap, lap_number, NULL)")),
    )
    is_in_lap = expr("next_pit_out - 1 <=> lap_number")
    return indexed_laps.withColumn("is_in_lap", is_in_lap).drop("next_pit_out")


def _assign_run_numbers(
    timing: Timing, indexed_laps: DataFrame, **window_functions: WindowFunction
) -> DataFrame:
    is_run_start = expr("is_pit_out_lap OR place = 1")
    laps_with_runs = timing.lap_order.add(
        indexed_laps,
        run_number=so_far(F.sum, is_run_start.cast("int")),
        run_start=so_far(F.max, when(is_run_start, col("place"))),
        **window_functions,
    )
    return laps_with_runs.withColumns(
        {
            "run_number": expr("int(run_number)"),
            "tyre_age": expr("int(place - run_start + 1)"),
        }
    ).drop("place", "run_start")
