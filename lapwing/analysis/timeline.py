"""Lap timelines: start and end timestamps, and the events within each lap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from lapwing.domain import LAP_KEY, SESSION_KEY
from lapwing.functions.clock import add_seconds
from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.functions.durations import TOTAL_SECONDS_TYPE
from lapwing.models.timing import Source, Timing
from lapwing.operators.intervals import count_points_in_intervals
from lapwing.operators.ordered import aggregate_preceding, next_non_null
from lapwing.registry import job

# Imputed duration for laps with no recorded time.
ASSUMED_LAP_SECONDS = 90


@job
def lap_clock_rebuild(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each lap's start time from the session start and the car's preceding lap times.

    This provides a start time where the recorded one is missing or unreliable. `assumed_laps` is
    the number of preceding laps whose duration was imputed.
    """
    timing = Timing.of(spark, source)
    laps = timing.lap_order.add(
        timing.laps("lap_duration"),
        elapsed=aggregate_preceding(
            F.sum, coalesce("lap_duration", lit(ASSUMED_LAP_SECONDS))
        ),
        untimed=aggregate_preceding(F.sum, isnull("lap_duration").cast("int")),
    )
    elapsed = coalesce_zero("elapsed").cast(TOTAL_SECONDS_TYPE)
    return timing.with_session(laps, "date_start", how="left").select(
        *LAP_KEY,
        *alias_columns(
            elapsed_seconds=elapsed,
            assumed_laps=coalesce_zero("untimed").cast("int"),
            rebuilt_start=add_seconds("date_start", elapsed),
        ),
    )


@job
def lap_window_event_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each lap's time window and count the race-control messages within it.

    A window ends at the start of the car's next published lap, falling back to the session end.
    """
    timing = Timing.of(spark, source)
    laps = timing.laps("date_start").withColumnRenamed("date_start", "start")
    laps = timing.lap_order.add(laps, next_lap=next_non_null(struct("start")))
    windows = timing.with_session(laps, "date_end", how="left").select(
        *LAP_KEY, "start", coalesce("next_lap.start", "date_end").alias("end")
    )
    events = timing.raw["race_control"].select(
        "row_id", *SESSION_KEY, col("date").alias("at")
    )
    skewed_groups = timing.raw.crowded(SESSION_KEY, "laps", "race_control")
    return count_points_in_intervals(
        windows, events.dropna().distinct(), SESSION_KEY, skewed_groups
    ).toDF(*LAP_KEY, "window_start", "window_end", "event_count", "first_event_at")
