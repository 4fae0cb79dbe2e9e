"""Distances, speeds and records by circuit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from lapwing.domain import CIRCUIT_COLUMN, LAP_KEY, SESSION_KEY
from lapwing.functions.columns import (
    alias_columns,
    coalesce_false,
    coalesce_zero,
    safe_divide,
)
from lapwing.functions.durations import SECONDS_TYPE
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import Ordered, aggregate_preceding, next_non_null
from lapwing.registry import job

KMH_PER_METRE_PER_SECOND = 3.6


@job
def circuit_mileage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance driven and the fastest lap's average speed per season and circuit.

    Circuits missing from the lookup table stay in the report so they can be added to the lookup.
    """
    timing = Timing.of(spark, source)
    session_stats = (
        timing.laps("lap_duration")
        .where("lap_duration > 0")
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(laps=count("*"), fastest=F.min("lap_duration")))
    )
    season_stats = (
        timing.sessions.join(session_stats, SESSION_KEY, "left")
        .groupBy("year", CIRCUIT_COLUMN)
        .agg(
            *alias_columns(
                session_count=count("*"),
                timed_laps=coalesce_zero(F.sum("laps")),
                fastest=F.min("fastest"),
            )
        )
    )
    lookup = timing.raw["circuits"].withColumn("in_lookup", lit(True))
    return season_stats.join(lookup, CIRCUIT_COLUMN, "left").select(
        "year",
        CIRCUIT_COLUMN,
        coalesce_false("in_lookup").alias("in_lookup"),
        "country_code",
        "session_count",
        "timed_laps",
        *alias_columns(
            distance_m=col("timed_laps") * col("length_m"),
            best_speed_kmh=safe_divide("length_m", "fastest")
            * KMH_PER_METRE_PER_SECOND,
        ),
    )


@job
def circuit_record_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Return each circuit's race lap record history: driver, improvement, and dates set and broken."""
    timing = Timing.of(spark, source).races()
    best_laps = (
        timing.laps("lap_duration")
        .where("lap_duration > 0")
        .groupBy(*SESSION_KEY)
        .agg(F.min(struct("lap_duration", "lap_number", "driver_number")).alias("best"))
        .select(*SESSION_KEY, "best.*")
    )
    races = timing.with_session(best_laps, CIRCUIT_COLUMN, "date_start").where(
        "date_start IS NOT NULL"
    )
    sort_keys = ["date_start", "session_key"]
    races = Ordered([CIRCUIT_COLUMN], sort_keys).add(
        races, old_record=aggregate_preceding(F.min, "lap_duration")
    )
    records = races.where("old_record IS NULL OR lap_duration < old_record")
    # Each record beats the previous one by at least a millisecond, so the partitions stay small.
    record_window = Ordered([CIRCUIT_COLUMN], sort_keys, crowded=False)
    records = record_window.add(records, broken_at=next_non_null("date_start"))
    improvement = (col("old_record") - col("lap_duration")).cast(SECONDS_TYPE)
    return records.select(
        CIRCUIT_COLUMN,
        *LAP_KEY,
        "lap_duration",
        *alias_columns(set_at="date_start", improvement_seconds=improvement),
        "broken_at",
    )
