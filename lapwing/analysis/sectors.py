"""Sector time imputation and ideal lap times."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from lapwing.domain import CAR, LAP_KEY, SECTOR_COLUMNS, SESSION_KEY
from lapwing.functions.columns import all_not_null, alias_columns
from lapwing.functions.durations import SECONDS_TYPE, TOTAL_SECONDS_TYPE, min_positive
from lapwing.models.timing import Source, Timing
from lapwing.operators.skew import with_group_totals
from lapwing.registry import job

# Assumed fractions of lap time for the first two sectors. The third sector is the remainder.
SECTOR_SHARES = [Decimal("0.32"), Decimal("0.35")]

_BEST_SECTORS = ["best_sector_1", "best_sector_2", "best_sector_3"]


@job
def sector_split(spark: SparkSession, source: Source) -> DataFrame:
    """Impute sector times for timed laps that have none, so that they sum to the lap duration."""
    duration = col("lap_duration")
    sector_1, sector_2 = (F.round(duration * share, 3) for share in SECTOR_SHARES)
    is_estimated = duration.isNotNull() & coalesce(*SECTOR_COLUMNS).isNull()
    sectors = {
        name: when(is_estimated, estimate.cast(SECONDS_TYPE)).otherwise(col(name))
        for name, estimate in zip(
            SECTOR_COLUMNS, (sector_1, sector_2, duration - sector_1 - sector_2)
        )
    }
    laps = Timing.of(spark, source).laps("lap_duration", *SECTOR_COLUMNS)
    return laps.select(
        *LAP_KEY, "lap_duration", *alias_columns(**sectors, estimated=is_estimated)
    )


@job
def ideal_laps(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each car's best sectors into an ideal lap time and compute the gap to its actual best lap.

    `fastest_sectors` counts the sectors in which the car set or tied the session's best time. Cars
    missing a sector are excluded from the output but still count towards the session bests.
    """
    best_sectors = {
        alias: min_positive(sector)
        for alias, sector in zip(_BEST_SECTORS, SECTOR_COLUMNS)
    }
    car_stats = (
        Timing.of(spark, source)
        .laps("lap_duration", *SECTOR_COLUMNS)
        .groupBy(*CAR)
        .agg(
            *alias_columns(
                **best_sectors, best_lap_seconds=min_positive("lap_duration")
            )
        )
        .dropna(how="all", subset=_BEST_SECTORS)
    )
    car_stats = with_group_totals(
        car_stats,
        SESSION_KEY,
        **{f"session_{name}": F.min(name) for name in best_sectors},
    )
    ideal_time = sum(map(col, best_sectors))
    fastest_sector_count = sum(
        (col(name) == col(f"session_{name}")).cast("int") for name in best_sectors
    )
    return car_stats.where(all_not_null(best_sectors)).select(
        *CAR,
        *best_sectors,
        ideal_time.cast(TOTAL_SECONDS_TYPE).alias("ideal_seconds"),
        "best_lap_seconds",
        (col("best_lap_seconds") - ideal_time)
        .cast(TOTAL_SECONDS_TYPE)
        .alias("unused_seconds"),
        fastest_sector_count.alias("fastest_sectors"),
    )
