"""Coverage checks for stint and pit stop data against the laps they describe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from lapwing.domain import CAR, LAP_KEY, SESSION_KEY, UNKNOWN_COMPOUND
from lapwing.functions.columns import (
    all_not_null,
    alias_columns,
    coalesce_zero,
    safe_divide,
    sum_columns,
)
from lapwing.functions.laps import has_known_compound, is_valid_lap, normalise_compound
from lapwing.models.runs import get_laps_with_runs
from lapwing.models.stints import (
    build_compound_end_lap_windows,
    build_active_compound_columns,
    get_stint_starts,
)
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.intervals import count_points_in_intervals
from lapwing.operators.ordered import Ordered, aggregate_preceding, so_far
from lapwing.operators.skew import join_lookup
from lapwing.registry import job
from lapwing.sources.warehouse import Warehouse


@job
def unmapped_compounds(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report each raw compound that is published as UNKNOWN, with its stint and lap counts.

    A new compound, or a new spelling of one, shows up here first.
    """
    raw = Timing.of(spark, source).raw
    skewed_groups = raw.crowded(CAR, "laps", "stints")
    unmapped_stints = raw["stints"].where(normalise_compound() == UNKNOWN_COMPOUND)

    # Trim overlaps with earlier stints of the same raw compound to avoid double-counting laps.
    intervals = (
        get_stint_starts(unmapped_stints)
        .groupBy(*LAP_KEY, "compound")
        .agg(F.max("lap_end").alias("last"))
    )
    intervals = intervals.withColumn("end", col("last").cast("bigint") + 1)
    intervals = Ordered([*CAR, "compound"], ["lap_number"], skewed_groups).add(
        intervals, covered=aggregate_preceding(F.max, "end")
    )
    intervals = intervals.selectExpr(
        *CAR, "compound", "greatest(lap_number, covered) AS start", "end"
    )
    laps = (
        raw["laps"]
        .where(is_valid_lap())
        .selectExpr(*CAR, "bigint(lap_number) AS at")
        .distinct()
    )
    laps = join_lookup(laps, unmapped_stints.select(*CAR).distinct(), CAR, "left_semi")

    lap_counts = count_points_in_intervals(intervals, laps, CAR, skewed_groups).select(
        "compound", "point_count"
    )
    report = (
        union_all([unmapped_stints.select("compound", "row_id").distinct(), lap_counts])
        .groupBy(col("compound").alias("raw_compound"))
        .agg(
            *alias_columns(
                stint_count=count("row_id"),
                lap_count=coalesce_zero(F.sum("point_count")),
            )
        )
    )
    return Warehouse(spark, target).replace("monitoring.unmapped_compounds", report)


@job
def stint_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find cars whose stints don't cover each lap exactly once, as the compound lookup assumes.

    Each distinct stint emits +1 at its first lap and -1 after its last. The running sum gives the
    number of stints covering each lap without a range join.
    """
    raw = Timing.of(spark, source).raw
    boundaries = get_stint_starts(raw["stints"]).selectExpr(
        *CAR,
        "struct(lap_start, lap_end, compound) AS stint",
        "stack(2, bigint(lap_number), 1, bigint(lap_end) + 1, -1) AS (lap_number, change)",
    )
    laps = (
        raw["laps"]
        .where(is_valid_lap())
        .selectExpr(*CAR, "bigint(lap_number) AS lap_number")
    )

    def add_stint_coverage(events: DataFrame, ordering: Ordered) -> DataFrame:
        deduplicated = (
            events.distinct()
            .select("*", "stint.*")
            .withColumn("compound", normalise_compound())
        )
        return ordering.add(
            deduplicated,
            cover=so_far(F.sum, coalesce_zero("change")),
            **build_compound_end_lap_windows(),
        )

    boundaries_before_laps = ["lap_number", isnull("stint"), "stint"]
    car_ordering = Ordered.sized_for(CAR, boundaries_before_laps, laps, boundaries)
    lap_coverage = car_ordering.apply(
        union_all([laps, boundaries]), add_stint_coverage
    ).where("stint IS NULL")

    stint_count = col("cover")
    compounds = build_active_compound_columns()
    return (
        lap_coverage.groupBy(*CAR)
        .agg(
            *alias_columns(
                lap_count=count("*"),
                uncovered_laps=count_if(stint_count == 0),
                overlapped_laps=count_if(stint_count > 1),
                conflicting_laps=count_if(least(*compounds) != greatest(*compounds)),
                first_problem_lap=F.min(when(stint_count != 1, col("lap_number"))).cast(
                    "int"
                ),
            )
        )
        .where("first_problem_lap IS NOT NULL")
    )


@job
def unknown_compound_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Report each season's share of race laps on UNKNOWN tyres and count laps without a stint."""
    timing = Timing.of(spark, source).races()
    counts = {
        "race_laps": count("*"),
        "unknown_laps": count_if(~has_known_compound()),
        "no_stint_laps": count_if(~col("has_stint")),
    }
    sessions = (
        timing.laps("compound", "has_stint")
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(**counts))
    )
    seasons = (
        timing.with_session(sessions, "year").groupBy("year").agg(*sum_columns(*counts))
    )
    return seasons.withColumn("unknown_ratio", safe_divide("unknown_laps", "race_laps"))


@job
def pit_data_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each season's share of race pit exits with a timed stop; other stops go uncounted."""
    timing = Timing.of(spark, source).races()
    is_out_lap = col("is_pit_out_lap")
    has_stop = isnotnull("pit_duration")
    is_mid_race_out_lap = is_out_lap & (col("lap_number") > 1)
    counts = {
        "pit_out_laps": count_if(is_mid_race_out_lap),
        "matched_laps": count_if(is_mid_race_out_lap & has_stop),
        "stray_pit_laps": count_if(has_stop & ~is_out_lap),
    }
    laps = timing.laps("is_pit_out_lap", "pit_duration")
    sessions = laps.groupBy(*SESSION_KEY).agg(
        *alias_columns(has_stops=F.max(has_stop), **counts)
    )
    race_counts = alias_columns(
        race_count=count("*"), races_with_pit_data=count_if("has_stops")
    )
    seasons = (
        timing.with_session(sessions, "year")
        .groupBy("year")
        .agg(*race_counts, *sum_columns(*counts))
    )
    return seasons.withColumn("coverage", safe_divide("matched_laps", "pit_out_laps"))


@job
def pit_lap_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Count each season's pit stops by the type of lap the API records them on.

    The lap table expects the out-lap. A stop recorded on the in-lap is published a lap early, and
    one recorded on a nonexistent lap is not published at all.
    """
    timing = Timing.of(spark, source)
    stops = timing.raw["pit"].where(all_not_null(LAP_KEY)).select(*LAP_KEY).distinct()
    is_out_lap = col("is_pit_out_lap")
    is_in_lap = col("is_in_lap")
    counts = {
        "stop_count": count("*"),
        "on_out_lap": count_if(is_out_lap),
        "on_in_lap": count_if(is_in_lap & ~is_out_lap),
        "on_other_lap": count_if(~is_in_lap & ~is_out_lap),
        "on_missing_lap": count_if(is_out_lap.isNull()),
    }
    sessions = (
        stops.join(get_laps_with_runs(timing), LAP_KEY, "left")
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(**counts))
    )
    return (
        timing.with_session(sessions, "year").groupBy("year").agg(*sum_columns(*counts))
    )
