"""Checks for session and driver issues that would silently corrupt the published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lapwing.domain import CAR, DRIVER_SEASON_KEY, SESSION_KEY, SESSION_TYPES, UNKNOWN
from lapwing.functions.columns import alias_columns, coalesce_false, sum_if
from lapwing.functions.laps import is_race, is_valid_lap
from lapwing.models.drivers import driver_seasons
from lapwing.models.timing import Source, Timing
from lapwing.quality.incidents import ERROR, WARNING, record, record_incident_if_any
from lapwing.registry import job
from lapwing.sources.warehouse import Warehouse


@job
def missing_driver_meta(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine the driver-seasons that have laps but no driver record, as an error.

    The season statistics start from the driver records, so these laps are in nobody's figures.
    """
    timing = Timing.of(spark, source)
    warehouse = Warehouse(spark, target)
    car_lap_counts = timing.laps().groupBy(*CAR).agg(count("*").alias("laps"))
    season_totals = (
        timing.with_session(car_lap_counts, "year", "session_type")
        .where("year IS NOT NULL")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            *alias_columns(
                total_laps=F.sum("laps"),
                race_laps=sum_if(is_race(), "laps"),
                session_count=count("*"),
                first_session_key=F.min("session_key"),
            )
        )
    )
    unmatched = season_totals.join(
        _get_driver_seasons(timing, timing.raw["drivers"]),
        DRIVER_SEASON_KEY,
        "left_anti",
    )
    quarantined = warehouse.replace("quarantine.missing_driver_meta", unmatched)
    record_incident_if_any(
        warehouse, ERROR, "driver-seasons with laps but no driver record", quarantined
    )
    return quarantined


@job
def zero_laps_warning(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Warn about drivers entered for a season with no laps, which may indicate missing loads."""
    timing = Timing.of(spark, source)
    warehouse = Warehouse(spark, target)
    drivers_with_laps = _get_driver_seasons(
        timing, timing.raw["laps"].where(is_valid_lap())
    )
    drivers_without_laps = (
        driver_seasons(timing.raw["drivers"], timing.sessions)
        .where("team_name IS NOT NULL")
        .join(drivers_with_laps, DRIVER_SEASON_KEY, "left_anti")
        .select(
            *DRIVER_SEASON_KEY,
            "driver_name",
            "team_name",
            *alias_columns(sessions_entered="session_count", severity=lit(WARNING)),
        )
    )
    report = warehouse.replace("monitoring.drivers_without_laps", drivers_without_laps)
    record_incident_if_any(warehouse, WARNING, "driver-seasons without laps", report)
    return report


@job
def session_type_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Map unexpected session types to Unknown and record a warning for each distinct value."""
    is_accepted = coalesce_false(col("session_type").isin(SESSION_TYPES))
    sessions = Timing.of(spark, source).sessions
    unexpected_types = sessions.where(~is_accepted).groupBy(
        col("session_type").alias("subject")
    )
    findings = unexpected_types.agg(count("*").alias("row_count"))
    record(Warehouse(spark, target), WARNING, "unforeseen session type", findings)
    return sessions.select(
        *SESSION_KEY,
        "session_name",
        *alias_columns(
            raw_session_type="session_type",
            session_type=when(is_accepted, col("session_type")).otherwise(UNKNOWN),
            quarantined=~is_accepted,
        ),
    )


def _get_driver_seasons(timing: Timing, df: DataFrame) -> DataFrame:
    """Return the distinct driver-season keys for the rows in `df`."""
    cars = df.select(*CAR).distinct()
    return timing.with_session(cars, "year").select(*DRIVER_SEASON_KEY).distinct()
