"""Pace reports: clean laps, best laps and lap time distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    rank,
    sequence,
    struct,
)

from lapwing.domain import CAR, CIRCUIT_COLUMN, LAP_KEY, RUN_KEY, SESSION_KEY
from lapwing.functions.columns import alias_columns, safe_divide
from lapwing.functions.durations import SECONDS_TYPE
from lapwing.models.runs import get_laps_with_pace
from lapwing.models.timing import Source, Timing
from lapwing.operators.quantiles import percentile, value_counts
from lapwing.registry import job

ROLLING_LAPS = 5
_LAPS_PER_BLOCK = 1_000


@job
def pace_laps(spark: SparkSession, source: Source) -> DataFrame:
    """Select laps with representative pace, plus tyre and session columns, for downstream analysis."""
    timing = Timing.of(spark, source)
    session_columns = ["year", "session_type", CIRCUIT_COLUMN]
    laps = timing.with_session(
        get_laps_with_pace(timing).where("is_pace_lap"), *session_columns
    )
    return laps.select(
        *LAP_KEY, *session_columns, "compound", "run_number", "tyre_age", "lap_duration"
    )


@job
def rolling_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each car's rolling lap time mean and range over the last five lap numbers of its run.

    Runs are partitioned into blocks of lap numbers, each overlapping the last laps of the previous
    block. This bounds the window partition size regardless of run length.
    """
    timing = Timing.of(spark, source)
    primary_block = expr(f"lap_number div {_LAPS_PER_BLOCK}")
    last_block = expr(
        f"(bigint(lap_number) + {ROLLING_LAPS - 1}) div {_LAPS_PER_BLOCK}"
    )
    rolling_window = (
        Window.partitionBy(*RUN_KEY, "block")
        .orderBy("lap_number")
        .rangeBetween(1 - ROLLING_LAPS, 0)
    )
    lap_count, total_time, min_time, max_time = (
        aggregate("lap_duration").over(rolling_window)
        for aggregate in (count, F.sum, F.min, F.max)
    )
    metrics = {
        "window_laps": lap_count.cast("int"),
        "mean_seconds": safe_divide(total_time, lap_count),
        "spread_seconds": (max_time - min_time).cast(SECONDS_TYPE),
    }
    laps = (
        get_laps_with_pace(timing)
        .where("is_pace_lap")
        .withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumns(metrics)
        .where(col("block") == primary_block)
    )
    return timing.with_session(laps.select(*LAP_KEY, "lap_duration", *metrics))


@job
def lap_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact p10, p50 and p90 flying lap times per circuit, season and session type."""
    timing = Timing.of(spark, source)
    group_keys = [CIRCUIT_COLUMN, "year", "session_type"]
    laps = timing.laps("lap_duration", "is_pit_out_lap")
    flying_laps = timing.with_session(
        laps.where("lap_duration > 0 AND NOT is_pit_out_lap"), *group_keys
    )
    percentiles = {
        f"p{percent}_seconds": percentile("lap_duration", percent).cast("double")
        for percent in (10, 50, 90)
    }
    return (
        value_counts(flying_laps, group_keys, "lap_duration", timing.lap_time_sizes)
        .groupBy(*group_keys)
        .agg(*alias_columns(lap_count=F.sum("occurrences"), **percentiles))
    )


@job
def session_best_laps(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return the `top` fastest drivers per session with their best lap, compound and gap to first."""
    laps = (
        Timing.of(spark, source)
        .laps("lap_duration", "compound")
        .where("lap_duration > 0")
    )
    best_lap = F.min(struct("lap_duration", "lap_number", "compound")).alias("best")
    by_time = Window.partitionBy(*SESSION_KEY).orderBy("lap_duration")
    # Spark also applies the rank limit before the shuffle, so a large field does not cause skew.
    top_drivers = (
        laps.groupBy(*CAR)
        .agg(best_lap)
        .select(*CAR, "best.*")
        .withColumn("session_rank", rank().over(by_time))
        .where(col("session_rank") <= top)
    )
    gap = col("lap_duration") - first("lap_duration").over(by_time)
    output_columns = ["session_rank", "lap_number", "lap_duration", "compound"]
    return top_drivers.select(
        *CAR, *output_columns, gap.cast(SECONDS_TYPE).alias("gap_seconds")
    )
