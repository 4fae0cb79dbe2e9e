"""Driver career statistics. Driver numbers are reused, so drivers are distinguished by name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, last, lower, max_by, translate

from lapwing.domain import DRIVER_SEASON_KEY
from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.functions.durations import positive_or_null, rounded_mean
from lapwing.models.seasons import car_totals, aggregate_season_totals
from lapwing.models.timing import Source, Timing
from lapwing.registry import job

_COUNT_COLUMNS = ["total_laps", "total_race_laps", "total_pit_stops"]


@job
def driver_careers(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate career totals per driver, separating drivers who have used the same number.

    A new career starts when a number's driver name changes, ignoring case and spaces. Null names
    and missed seasons do not end a career. Race pace is the unweighted mean of positive lap times.
    """
    timing = Timing.of(spark, source)
    laps = timing.laps("lap_duration", "pit_duration")
    car_stats = car_totals(
        laps.withColumn("lap_duration", positive_or_null("lap_duration"))
    )
    # Each driver number has one row per year, so the window partitions stay small.
    by_year = Window.partitionBy("driver_number").orderBy("year")
    normalised_name = translate(lower("driver_name"), " ", "")
    previous_name = last(normalised_name, True).over(
        by_year.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timing.drivers.where("year IS NOT NULL")
        .join(
            aggregate_season_totals(car_stats, timing.sessions),
            DRIVER_SEASON_KEY,
            "left",
        )
        .withColumn("is_new_person", normalised_name != previous_name)
        .withColumn("career", count_if("is_new_person").over(by_year))
        .groupBy("driver_number", "career")
        .agg(
            *alias_columns(
                first_year=F.min("year"),
                last_year=F.max("year"),
                season_count=count("*").cast("int"),
                driver_name=expr("max_by(driver_name, nvl2(driver_name, year, NULL))"),
                team_name=max_by("team_name", "year"),
                **{name: coalesce_zero(F.sum(name)) for name in _COUNT_COLUMNS},
                avg_lap_duration_seconds=rounded_mean(
                    F.sum("lap_seconds"), F.sum("timed_laps")
                ),
                fastest_lap_seconds=F.min("fastest_lap_seconds"),
            )
        )
        .drop("career")
    )
