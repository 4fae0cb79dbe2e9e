"""Pit stop time loss and team rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from lapwing.domain import CAR, CIRCUIT_COLUMN, SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.functions.durations import MEDIAN_SECONDS_TYPE, positive_or_null
from lapwing.functions.laps import is_neutralised
from lapwing.models.drivers import get_car_teams
from lapwing.models.runs import get_laps_with_pace, median_pace
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import next_non_null
from lapwing.operators.quantiles import median, value_counts, with_rank
from lapwing.operators.skew import join_lookup, with_group_totals
from lapwing.registry import job
from lapwing.sources.scratch import materialize


@job
def pit_time_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median race time lost to a pit stop per circuit, with and without a safety car.

    The loss is the sum of the in-lap and out-lap times, minus twice the car's median pace lap time.
    """
    timing = Timing.of(spark, source).races()
    lap_time = positive_or_null("lap_duration")
    is_flagged = is_neutralised()
    laps = timing.lap_order.add(
        get_laps_with_pace(timing),
        next_lap=next_non_null(
            struct(*alias_columns(time=lap_time, flagged=is_flagged))
        ),
    ).select(
        *CAR,
        "lap_duration",
        "is_pace_lap",
        *alias_columns(
            stop_seconds=when(col("is_in_lap"), lap_time + col("next_lap.time")),
            neutralised=is_flagged | col("next_lap.flagged"),
        ),
    )
    is_stop = isnotnull("stop_seconds")
    laps = materialize(
        timing.with_session(laps.where(col("is_pace_lap") | is_stop), CIRCUIT_COLUMN)
    )
    car_paces = laps.where("is_pace_lap").groupBy(*CAR).agg(median_pace().alias("pace"))
    stops = join_lookup(laps.where(is_stop), car_paces, CAR)

    group_keys = [CIRCUIT_COLUMN, "neutralised"]
    median_loss = median("loss").cast("decimal(12,4)")
    return (
        value_counts(
            stops.withColumn("loss", expr("stop_seconds - 2 * pace")),
            group_keys,
            "loss",
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                stop_count=F.sum("occurrences"), median_loss_seconds=median_loss
            )
        )
    )


@job
def pit_stop_team_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank teams per season by the median gap between their pit stops and each race's fastest stop.

    Pit lanes differ in length, so raw durations are not comparable across races.
    """
    timing = Timing.of(spark, source).races()
    stops = timing.with_session(
        timing.laps("pit_duration").where("pit_duration > 0"), "year"
    )
    stops = with_group_totals(stops, SESSION_KEY, quickest=F.min("pit_duration"))
    stops = join_lookup(stops, get_car_teams(timing.raw["drivers"]), CAR)
    stops = stops.withColumn("excess", col("pit_duration") - col("quickest"))
    group_keys = ["year", "team_name"]
    team_stats = (
        value_counts(stops, group_keys, "excess", best=F.min("pit_duration"))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                stop_count=F.sum("occurrences"),
                best_stop_seconds=F.min("best"),
                median_excess_seconds=median("excess").cast(MEDIAN_SECONDS_TYPE),
            )
        )
    )
    return with_rank(team_stats, ["year"], "median_excess_seconds", "season_rank")
