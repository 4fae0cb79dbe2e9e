"""Consistency checks for values that are individually valid but contradict each other."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lower,
    min_by,
    struct,
    translate,
    when,
    year,
)

from lapwing.domain import CIRCUIT_COLUMN, SECTOR_COLUMNS, SESSION_KEY
from lapwing.functions.clock import SECOND, micros_between, add_seconds, utc_date
from lapwing.functions.columns import alias_columns
from lapwing.functions.laps import is_valid_lap
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import next_non_null
from lapwing.operators.skew import with_group_totals
from lapwing.registry import job

# The three sector times and the lap time are each rounded to the millisecond.
SECTOR_TOLERANCE = Decimal("0.002")
START_TOLERANCE = SECOND


@job
def session_calendar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per inconsistency between a session's year, official times and laps.

    An incorrect year assigns a session's laps to the wrong season, and an end time that is too
    early hides safety cars on its final laps.
    """
    timing = Timing.of(spark, source)
    lap_start_bounds = (
        timing.raw["laps"]
        .where(is_valid_lap())
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                first_lap_start=F.min("date_start"), last_lap_start=F.max("date_start")
            )
        )
    )
    start = col("date_start")
    end = col("date_end")
    checks = {
        "year_differs_from_start": col("year") != year(utc_date(start)),
        "ends_before_start": end <= start,
        "laps_before_start": col("first_lap_start") < start,
        "laps_after_end": col("last_lap_start") >= end,
        "laps_without_end": isnotnull("last_lap_start") & end.isNull(),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return timing.sessions.join(lap_start_bounds, SESSION_KEY, "left").select(
        *SESSION_KEY,
        explode(violations).alias("problem"),
        "year",
        start,
        end,
        *lap_start_bounds.columns[1:]
    )


@job
def lap_timing_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions where lap times don't match their sector times or the next lap's start.

    The safety-car flags and the running order both depend on accurate lap start times.
    """
    timing = Timing.of(spark, source)
    laps = timing.lap_order.add(
        timing.laps("lap_duration", *SECTOR_COLUMNS, "date_start"),
        next_lap=next_non_null(struct("lap_number", "date_start")),
    )
    sector_error = F.abs(sum(map(col, SECTOR_COLUMNS)) - col("lap_duration"))
    next_start = expr(
        "IF(next_lap.lap_number - 1 = lap_number, next_lap.date_start, NULL)"
    )
    start_error = F.abs(
        micros_between(add_seconds("date_start", "lap_duration"), next_start)
    )
    return (
        laps.groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                laps_with_sectors=count(sector_error),
                sector_mismatches=count_if(sector_error > SECTOR_TOLERANCE),
                laps_with_next_start=count(start_error),
                start_mismatches=count_if(start_error > START_TOLERANCE),
            )
        )
        .where("sector_mismatches + start_mismatches > 0")
    )


@job
def circuit_name_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find circuit names that differ from a more common one only in case, spaces or hyphens.

    Reports compare names exactly, so each variant splits a circuit's records and statistics.
    """
    name_counts = Timing.of(spark, source).sessions.groupBy(CIRCUIT_COLUMN).count()
    name_counts = name_counts.withColumn(
        "folded", lower(translate(CIRCUIT_COLUMN, " -", ""))
    )
    most_common_name = min_by(CIRCUIT_COLUMN, struct(-col("count"), CIRCUIT_COLUMN))
    return (
        with_group_totals(
            name_counts,
            ["folded"],
            usual_name=most_common_name,
            usual_count=F.max("count"),
        )
        .where(col(CIRCUIT_COLUMN) != col("usual_name"))
        .select(
            CIRCUIT_COLUMN,
            col("count").alias("session_count"),
            "usual_name",
            "usual_count",
        )
    )
