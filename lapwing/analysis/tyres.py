"""Tyre age, degradation and strategy."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    regr_sxx,
    regr_sxy,
    when,
)

from lapwing.domain import CAR, CIRCUIT_COLUMN, COMPOUNDS, LAP_KEY, RUN_KEY, SESSION_KEY
from lapwing.functions.columns import alias_columns, sum_if
from lapwing.functions.durations import MEDIAN_SECONDS_TYPE
from lapwing.functions.laps import has_known_compound
from lapwing.models.runs import (
    MIN_PACE_LAPS_IN_RUN,
    get_laps_with_runs,
    get_laps_with_pace,
    run_time_aggregates,
    summarise_runs,
)
from lapwing.models.timing import Source, Timing
from lapwing.operators.quantiles import median, value_counts
from lapwing.operators.skew import with_group_totals
from lapwing.registry import job


@job
def tyre_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lap's run number and tyre age, resetting the age at each pit-out lap."""
    laps = get_laps_with_runs(Timing.of(spark, source), "compound")
    return laps.select(*LAP_KEY, "compound", "run_number", "tyre_age")


@job
def stint_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise every run between pit stops: its laps, tyre, preceding stop and lap times."""
    laps = get_laps_with_runs(
        Timing.of(spark, source), "lap_duration", "compound", "pit_duration"
    )
    return summarise_runs(laps, **run_time_aggregates())


@job
def tyre_degradation(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate degradation in seconds per lap of tyre age, by season, circuit and compound.

    The slope is fitted within tyre sets (fixed effects), so fast and slow cars can be pooled.
    """
    timing = Timing.of(spark, source).races()
    tyre_set_stats = (
        get_laps_with_pace(timing)
        .where(col("is_pace_lap") & has_known_compound())
        .groupBy(*RUN_KEY, "compound")
        .agg(
            *alias_columns(
                laps=count("*"),
                covariation=regr_sxy("lap_duration", "tyre_age"),
                variation=regr_sxx("lap_duration", "tyre_age"),
            )
        )
        .where(col("laps") >= MIN_PACE_LAPS_IN_RUN)
    )
    slope = F.sum("covariation") / F.sum("variation")
    return (
        timing.with_session(tyre_set_stats, "year", CIRCUIT_COLUMN)
        .groupBy("year", CIRCUIT_COLUMN, "compound")
        .agg(
            *alias_columns(
                set_count=count("*"), lap_count=F.sum("laps"), seconds_per_lap=slope
            )
        )
    )


@job
def compound_pace_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare compound pairs per circuit by the gap between the same car's best laps on each."""
    timing = Timing.of(spark, source)
    best_laps = {
        compound: F.min(when(col("compound") == compound, col("lap_duration")))
        for compound in COMPOUNDS
    }
    comparisons = (
        expr(f"struct('{a}' AS compound_a, '{b}' AS compound_b, {b} - {a} AS gap)")
        for a, b in combinations(sorted(COMPOUNDS), 2)
    )
    gaps = (
        get_laps_with_pace(timing)
        .where("is_pace_lap")
        .groupBy(*CAR)
        .agg(*alias_columns(**best_laps))
        .select(*SESSION_KEY, inline(array(*comparisons)))
        .where("gap IS NOT NULL")
    )
    group_keys = [CIRCUIT_COLUMN, "compound_a", "compound_b"]
    return (
        value_counts(timing.with_session(gaps, CIRCUIT_COLUMN), group_keys, "gap")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                pair_count=F.sum("occurrences"),
                a_faster_count=sum_if(col("gap") > 0, "occurrences"),
                median_gap_seconds=median("gap").cast(MEDIAN_SECONDS_TYPE),
            )
        )
    )


@job
def race_strategies(spark: SparkSession, source: Source) -> DataFrame:
    """List each car's compound sequence and stop laps, and count the race's cars on that sequence."""
    timing = Timing.of(spark, source).races()

    def concat_in_run_order(expression: str, separator: str) -> Column:
        return expr(
            f"listagg({expression}, '{separator}') WITHIN GROUP (ORDER BY run_number)"
        )

    strategies = (
        summarise_runs(get_laps_with_runs(timing, "compound"))
        .groupBy(*CAR)
        .agg(
            *alias_columns(
                strategy=concat_in_run_order("compound", "-"),
                stop_count=F.max("run_number") - 1,
                stop_laps=concat_in_run_order(
                    "IF(run_number > 1, string(first_lap), NULL)", ","
                ),
                last_lap=F.max("last_lap"),
            )
        )
    )
    return with_group_totals(
        strategies, [*SESSION_KEY, "strategy"], drivers_on_strategy=count("*")
    )
