"""Validate and publish tables. Invalid rows are quarantined rather than dropped."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from lapwing.domain import (
    CIRCUIT_COLUMN,
    DRIVER_SEASON_KEY,
    FIRST_SEASON,
    LAST_SEASON,
    SESSION_KEY,
    SESSION_TYPES,
)
from lapwing.functions.columns import alias_columns, coalesce_false
from lapwing.functions.durations import min_positive
from lapwing.functions.laps import is_neutralised
from lapwing.models.drivers import driver_seasons, get_season_drivers
from lapwing.models.laps import MEASURES, build_lap_facts
from lapwing.models.seasons import car_totals, season_stats
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.skew import hint_hash_join, is_small, join_lookup
from lapwing.plans.build import Build
from lapwing.quality.incidents import ERROR, record_incident_if_any
from lapwing.registry import job
from lapwing.sources.schemas import PUBLISHED_SCHEMAS
from lapwing.sources.warehouse import Warehouse

ACCEPTED = "accepted"


class PublishResult(NamedTuple):
    """A model's rows as stored in the ``published`` and ``quarantine`` layers."""

    published: DataFrame
    quarantined: DataFrame


def publish_or_quarantine(
    warehouse: Warehouse, name: str, validated_df: DataFrame
) -> PublishResult:
    """Publish rows with a null `outcome` and quarantine the rest along with their outcome.

    The rows are computed once and written to a staging table partitioned by destination.
    """
    staged_df = validated_df.withColumn(
        "side", when(isnull("outcome"), "publish").otherwise("hold")
    )
    staged_df = warehouse.replace(f"staging.{name}", staged_df, partition_by=["side"])
    output_tables = {
        f"published.{name}": staged_df.where("side = 'publish'").drop(
            "side", "outcome"
        ),
        f"quarantine.{name}": staged_df.where("side = 'hold'").drop("side"),
    }
    return PublishResult(*warehouse.replace_each(output_tables))


def validate_sessions(sessions: DataFrame) -> DataFrame:
    outcome = (
        when(isnull("date_start"), "null_date_start")
        .when(
            ~coalesce_false(col("year").between(FIRST_SEASON, LAST_SEASON)), "bad_year"
        )
        .when(
            ~coalesce_false(col("session_type").isin(SESSION_TYPES)), "bad_session_type"
        )
    )
    return sessions.withColumn("outcome", outcome)


def validate_laps(
    laps: DataFrame, sessions: DataFrame, default_outcome: Column | None = None
) -> DataFrame:
    """Flag laps with no match in the stored `sessions` as orphans; others get `default_outcome`."""
    known_sessions = sessions.select(*SESSION_KEY, lit(True).alias("known"))
    known_sessions = (
        broadcast(known_sessions)
        if is_small(known_sessions)
        else hint_hash_join(known_sessions)
    )
    outcome = when(isnull("known"), "orphan").otherwise(default_outcome)
    return join_lookup(laps, known_sessions, SESSION_KEY, "left").select(
        *laps.columns, outcome.alias("outcome")
    )


def publish_validated(warehouse: Warehouse, timing: Timing) -> dict[str, PublishResult]:
    """Validate and publish the three tables in order, each using the accepted upstream rows."""
    sessions = publish_or_quarantine(
        warehouse, "sessions", validate_sessions(timing.sessions)
    )

    duration_outcome = when(col("lap_duration") <= 0, "bad_lap_duration")
    laps = validate_laps(timing.laps(*MEASURES), sessions.published, duration_outcome)
    laps = publish_or_quarantine(warehouse, "lap_times", laps)

    drivers = get_season_drivers(timing.raw["drivers"], sessions.published)
    stats = season_stats(drivers, car_totals(laps.published), sessions.published)
    name_outcome = when(isnull("driver_name"), "null_driver_name")
    stats = publish_or_quarantine(
        warehouse, "driver_season_stats", stats.withColumn("outcome", name_outcome)
    )
    return dict(zip(PUBLISHED_SCHEMAS, (sessions, laps, stats)))


@job
def validated_publish(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish sessions, laps and season statistics in order, each using the accepted upstream rows.

    Returns the accepted and quarantined row counts by model and outcome.
    """
    results = publish_validated(Warehouse(spark, target), Timing.of(spark, source))
    outcomes = (
        df.select(*alias_columns(model=lit(model), outcome=outcome))
        for model, result in results.items()
        for df, outcome in zip(result, (lit(ACCEPTED), "outcome"))
    )
    return (
        union_all(outcomes)
        .groupBy("model", "outcome")
        .agg(count("*").alias("row_count"))
    )


@job
def quarantine_orphan_laps(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the laps of known sessions, and quarantine and return the orphan laps.

    This validation is less strict than `validated_publish`, so it writes to separate tables:
    ``published.session_laps`` and ``quarantine.session_laps``.
    """
    build = Build.of(spark, source, target, keep_silver=False)
    sessions = build.sessions()
    laps = validate_laps(build_lap_facts(build.raw, sessions), sessions)
    return publish_or_quarantine(
        build.warehouse, "session_laps", laps
    ).quarantined.drop("outcome")


@job
def quarantine_drivers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine driver-seasons with a missing team or name and publish the rest.

    Records a data quality error if any rows are quarantined.
    """
    timing = Timing.of(spark, source)
    warehouse = Warehouse(spark, target)
    reason = when(isnull("team_name"), "no_team").when(isnull("driver_name"), "no_name")
    seasons = driver_seasons(timing.raw["drivers"], timing.sessions).withColumn(
        "outcome", reason
    )
    quarantined_df = publish_or_quarantine(warehouse, "drivers", seasons).quarantined
    record_incident_if_any(
        warehouse, ERROR, "driver-seasons without a team or name", quarantined_df
    )
    detail_columns = ["session_key", "driver_name", "team_name", "session_count"]
    return quarantined_df.select(
        *DRIVER_SEASON_KEY, col("outcome").alias("reason"), *detail_columns
    )


def build_session_overview(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Return each session's lap, driver, pit stop and neutralised lap counts and fastest lap."""
    count_exprs = {
        "lap_count": count("*"),
        "driver_count": count_distinct("driver_number"),
        "pit_stop_count": count("pit_duration"),
        "neutralised_laps": count_if(is_neutralised()),
    }
    session_stats = laps.groupBy(*SESSION_KEY).agg(
        *alias_columns(**count_exprs, fastest_lap_seconds=min_positive("lap_duration"))
    )
    session_details = sessions.select(*SESSION_KEY, "session_type", CIRCUIT_COLUMN)
    return session_details.join(session_stats, SESSION_KEY, "left").fillna(
        0, list(count_exprs)
    )


@job
def season_partitioned_publish(
    spark: SparkSession, source: Source, target: str | None = None, season: int = 2024
) -> DataFrame:
    """Publish sessions and laps partitioned by year and summarise `season` using partition pruning.

    Laps of unknown sessions and rows without a year are kept in the null-year partition.
    """
    timing = Timing.of(spark, source)
    tables = {
        "by_season.sessions": timing.sessions,
        "by_season.lap_times": timing.with_session(
            timing.laps(*MEASURES), "year", how="left"
        ),
    }
    stored_tables = Warehouse(spark, target).replace_each(tables, partition_by=["year"])
    return build_session_overview(
        *(df.where(col("year") == season) for df in stored_tables)
    )
