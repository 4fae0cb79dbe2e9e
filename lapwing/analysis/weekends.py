"""Race weekend analysis: each driver's qualifying result compared with their race result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from lapwing.analysis.race_order import classify_finishers, finish_aggregates
from lapwing.domain import CAR, CIRCUIT_COLUMN, SESSION_KEY
from lapwing.functions.clock import SECOND, micros_between
from lapwing.functions.columns import alias_columns, safe_divide
from lapwing.functions.durations import min_positive
from lapwing.models.runs import get_laps_with_pace, median_pace
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered, previous_non_null
from lapwing.operators.quantiles import with_rank
from lapwing.operators.skew import detect_skewed_groups
from lapwing.registry import job
from lapwing.sources.scratch import materialize

WEEKEND_MICROS = 72 * 3600 * SECOND

_VISIT_KEY = ["driver_number", CIRCUIT_COLUMN]


@job
def qualifying_to_race(spark: SparkSession, source: Source) -> DataFrame:
    """Match each race result to the driver's qualifying result and compare position and pace.

    The match is the latest qualifying session at the same circuit in which the driver set a time,
    if it started at most 72 hours before the race. This as-of join uses a time-ordered union
    instead of a pairwise join.
    """
    timing = Timing.of(spark, source)
    race_timing = timing.races()
    qualifying_timing = timing.only("Qualifying")

    pace = median_pace(when(col("is_pace_lap"), col("lap_duration")))
    cars = (
        get_laps_with_pace(race_timing, "date_start")
        .groupBy(*CAR)
        .agg(*alias_columns(**finish_aggregates(), pace=pace))
    )
    results = classify_finishers(race_timing, cars).select(*CAR, "position", "pace")

    best_laps = qualifying_timing.laps("lap_duration").groupBy(*CAR)
    best_laps = best_laps.agg(min_positive("lap_duration").alias("seconds")).dropna()
    grid = with_rank(best_laps, SESSION_KEY, "seconds", "place")
    grid = qualifying_timing.with_session(grid, CIRCUIT_COLUMN, "date_start")
    qualifying_result = struct(*SESSION_KEY, "date_start", "seconds", "place").alias(
        "attempt"
    )
    driver_sessions = materialize(
        union_all(
            [
                race_timing.with_session(results, CIRCUIT_COLUMN, "date_start"),
                grid.select(*CAR, CIRCUIT_COLUMN, "date_start", qualifying_result),
            ]
        )
    )
    # Sort races first on ties, so a race never matches a qualifying session with the same start time.
    order_by = ["date_start", isnotnull("attempt"), "session_key"]
    with_latest_qualifying = Ordered(
        _VISIT_KEY, order_by, detect_skewed_groups(_VISIT_KEY, driver_sessions)
    ).add(driver_sessions, latest=previous_non_null("attempt"))
    is_same_weekend = (
        micros_between("latest.date_start", "date_start") <= WEEKEND_MICROS
    )
    qualifying = when(is_same_weekend, col("latest"))
    return with_latest_qualifying.where("attempt IS NULL").select(
        *CAR,
        *alias_columns(
            finish_position="position",
            qualifying_session_key=qualifying["session_key"],
            qualifying_seconds=qualifying["seconds"],
            qualifying_position=qualifying["place"],
            places_gained=qualifying["place"] - col("position"),
            race_pace_seconds="pace",
            pace_ratio=safe_divide("pace", qualifying["seconds"]),
        ),
    )
