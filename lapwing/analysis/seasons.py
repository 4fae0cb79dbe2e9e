"""Season-level reports that supplement the published summary."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lag,
    struct,
    when,
)

from lapwing.domain import CAR, DRIVER_SEASON_KEY, FLAG_COLUMNS
from lapwing.functions.columns import (
    alias_columns,
    coalesce_zero,
    safe_divide,
    sum_if,
    sum_columns,
)
from lapwing.functions.durations import (
    TOTAL_SECONDS_TYPE,
    min_positive,
    positive_or_null,
    rounded_mean,
)
from lapwing.functions.laps import is_neutralised, is_race
from lapwing.models.drivers import get_car_teams
from lapwing.models.timing import Source, Timing
from lapwing.registry import job

_DIMENSIONS = ["year", "session_type", "compound"]


@job
def valid_lap_season_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each driver's race pace per season from positive lap times only.

    The published summary includes zero and negative times as is; here they are counted as invalid.
    """
    timing = Timing.of(spark, source)
    races = timing.races()
    duration = col("lap_duration")
    count_aggs = {
        "valid_laps": count_if(duration > 0),
        "invalid_laps": count_if(duration <= 0),
        "untimed_laps": count_if(duration.isNull()),
    }
    duration_aggs = alias_columns(
        total=F.sum(positive_or_null(duration)), fastest=min_positive(duration)
    )
    car_stats = (
        races.laps("lap_duration")
        .groupBy(*CAR)
        .agg(*alias_columns(**count_aggs), *duration_aggs)
    )
    season_stats = (
        races.with_session(car_stats, "year")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            *sum_columns(*count_aggs, "total"),
            F.min("fastest").alias("fastest_lap_seconds"),
        )
    )
    return timing.drivers.join(season_stats, DRIVER_SEASON_KEY, "left").select(
        *DRIVER_SEASON_KEY,
        *(coalesce_zero(name).cast("int").alias(name) for name in count_aggs),
        rounded_mean("total", "valid_laps").alias("avg_lap_duration_seconds"),
        "fastest_lap_seconds",
    )


@job
def team_session_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each driver's season by their team in each session, so a transfer credits both teams."""
    timing = Timing.of(spark, source)
    car_stats = (
        timing.laps("lap_duration")
        .groupBy(*CAR)
        .agg(*alias_columns(laps=count("*"), fastest=min_positive("lap_duration")))
        .join(get_car_teams(timing.raw["drivers"]), CAR, "left")
    )
    return (
        timing.with_session(car_stats, "year", "session_type")
        .groupBy(*DRIVER_SEASON_KEY, "team_name")
        .agg(
            *alias_columns(
                session_count=count("*"),
                total_laps=F.sum("laps"),
                race_laps=sum_if(is_race(), "laps"),
                fastest_race_lap_seconds=F.min(when(is_race(), col("fastest"))),
            )
        )
    )


@job
def season_over_season(spark: SparkSession, source: Source) -> DataFrame:
    """Compute year-over-year changes per driver number, and flag team or name changes."""
    stats = Timing.of(spark, source).season_stats("lap_duration", "pit_duration")
    # Each driver number has one row per season, so the window partitions stay small.
    by_year = Window.partitionBy("driver_number").orderBy("year")

    def has_changed(name: str) -> Column:
        return ~col(name).eqNullSafe(col(f"earlier.{name}"))

    def compute_delta(name: str) -> Column:
        return col(name) - col(f"earlier.{name}")

    return (
        stats.withColumn("earlier", lag(struct(*stats.columns)).over(by_year))
        .where("earlier.year + 1 = year")
        .select(
            *DRIVER_SEASON_KEY,
            "team_name",
            *alias_columns(
                previous_team_name="earlier.team_name",
                team_changed=has_changed("team_name"),
                name_changed=has_changed("driver_name"),
                race_laps_change=compute_delta("total_race_laps"),
                pit_stops_change=compute_delta("total_pit_stops"),
                avg_lap_change_seconds=compute_delta("avg_lap_duration_seconds").cast(
                    TOTAL_SECONDS_TYPE
                ),
                avg_pit_change_seconds=compute_delta("avg_pit_duration_seconds").cast(
                    TOTAL_SECONDS_TYPE
                ),
            ),
        )
    )


@job
def season_dashboard_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of lap metrics by season, session type and compound, including totals.

    `level` is a bitmask of the rolled-up dimensions: season (4), session type (2) and compound (1).
    """
    timing = Timing.of(spark, source)
    valid_duration = positive_or_null("lap_duration")
    totals = {
        "lap_count": count("*"),
        "pit_stop_count": count("pit_duration"),
        "neutralised_laps": count_if(is_neutralised()),
        "timed_laps": count(valid_duration),
        "timed_seconds": F.sum(valid_duration),
    }
    rollup_aggs = [*sum_columns(*totals), F.min("fastest").alias("fastest")]
    laps = timing.laps("lap_duration", "compound", "pit_duration", *FLAG_COLUMNS)
    car_stats = laps.groupBy(*CAR, "compound").agg(
        *alias_columns(**totals, fastest=F.min(valid_duration))
    )

    # Pre-aggregate by driver and by session before the cube multiplies the rows. Counting those
    # rows gives the distinct counts; totals use only the session rows to avoid double counting.
    pre_aggregated = (
        timing.with_session(car_stats, "year", "session_type")
        .groupingSets([[*_DIMENSIONS, key] for key in CAR], *_DIMENSIONS, *CAR)
        .agg(*rollup_aggs)
    )
    dimension_subsets = [
        [name for bit, name in zip((4, 2, 1), _DIMENSIONS) if not level & bit]
        for level in range(8)
    ]
    level = sum(grouping(name) * bit for bit, name in zip((4, 2, 1), _DIMENSIONS))
    cube = pre_aggregated.groupingSets(
        [[*subset, *CAR] for subset in dimension_subsets], *_DIMENSIONS, *CAR
    ).agg(level.cast("int").alias("level"), *rollup_aggs)

    def sum_session_rows(name: str) -> Column:
        return F.sum(when(isnotnull("session_key"), col(name)))

    return cube.groupBy("level", *_DIMENSIONS).agg(
        *alias_columns(
            lap_count=sum_session_rows("lap_count"),
            driver_count=count("driver_number"),
            session_count=count("session_key"),
            pit_stop_count=sum_session_rows("pit_stop_count"),
            neutralised_laps=sum_session_rows("neutralised_laps"),
            fastest_lap_seconds=F.min("fastest"),
            mean_lap_seconds=safe_divide(
                sum_session_rows("timed_seconds"), sum_session_rows("timed_laps")
            ),
        )
    )
