"""Approximate aggregates using bounded-size sketches, for groups too large to sort or deduplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from lapwing.domain import CAR, LAP_KEY
from lapwing.functions.clock import format_year_month, utc_month
from lapwing.functions.columns import alias_columns, sum_columns
from lapwing.functions.durations import to_millis, seconds
from lapwing.functions.laps import is_valid_lap
from lapwing.models.timing import Source, Timing
from lapwing.registry import job
from lapwing.sources.warehouse import Warehouse

PERCENTILES = [5, 50, 95, 99]
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a standard error of about 0.8 %.
REGISTER_BITS = 14

_DISTINCT_KEYS = {"drivers": ["driver_number"], "entries": CAR, "laps": LAP_KEY}


def build_monthly_sketches(laps: DataFrame) -> DataFrame:
    """Aggregate raw `laps` by UTC month into a row count and a HyperLogLog sketch per key."""
    sketches = {
        name: hll_sketch_agg(xxhash64(*key_columns), REGISTER_BITS)
        for name, key_columns in _DISTINCT_KEYS.items()
    }
    return (
        laps.where(is_valid_lap() & isnotnull("date_start"))
        .groupBy(utc_month("date_start").alias("month"))
        .agg(*alias_columns(row_count=count("*"), **sketches))
    )


def estimate_coverage_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches into distinct-count estimates per month, per year and overall."""
    periods = array(
        format_year_month("month"), format_string("%04d", year("month")), lit("all")
    )
    estimates = {
        f"approx_{name}": hll_sketch_estimate(hll_union_agg(name))
        for name in _DISTINCT_KEYS
    }
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*sum_columns("row_count"), *alias_columns(**estimates))
    )


@job
def approx_distinct_coverage(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the distinct drivers, entries and laps per month, per year and overall.

    The monthly sketches are persisted so other periods can be computed without rescanning the laps.
    """
    monthly_sketches = build_monthly_sketches(Timing.of(spark, source).raw["laps"])
    return estimate_coverage_by_period(
        Warehouse(spark, target).replace("summaries.lap_months", monthly_sketches)
    )


@job
def approx_lap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lap-time quantiles per season and session type, without interpolation."""
    timing = Timing.of(spark, source)
    group_keys = ["year", "session_type"]
    # A task with many groups falls back to sort-based aggregation, so its input must stay small.
    laps = timing.laps_with_session(["lap_duration"], group_keys).where(
        "lap_duration > 0"
    )
    fractions = [percent / 100 for percent in PERCENTILES]
    quantile_millis = percentile_approx(
        to_millis("lap_duration"), fractions, QUANTILE_ACCURACY
    )
    quantiles = {
        f"p{percent:02d}_seconds": seconds(quantile_millis[index])
        for index, percent in enumerate(PERCENTILES)
    }
    return laps.groupBy(*group_keys).agg(
        *alias_columns(lap_count=count("*"), **quantiles)
    )
