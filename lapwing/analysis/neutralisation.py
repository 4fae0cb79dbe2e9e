"""Safety car and virtual safety car reports: periods, frequency and suspected unflagged events."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from lapwing.domain import (
    CAR,
    CIRCUIT_COLUMN,
    FLAG_CATEGORIES,
    FLAG_COLUMNS,
    SESSION_KEY,
)
from lapwing.functions.columns import alias_columns, safe_divide, sum_columns
from lapwing.functions.durations import (
    MEDIAN_SECONDS_TYPE,
    TOTAL_SECONDS_TYPE,
    positive_or_null,
)
from lapwing.functions.laps import is_neutralised
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import row_number
from lapwing.operators.quantiles import median, value_counts
from lapwing.operators.skew import with_group_totals
from lapwing.registry import job

# A lap is slow for the whole field when its median time exceeds this multiple of the race median
# and at least this many cars drove it.
SLOW_FIELD_FACTOR = Decimal("1.15")
MIN_CARS_IN_FIELD = 3


@job
def neutralised_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each car's consecutive flagged laps into periods and count the pit stops in each."""
    timing = Timing.of(spark, source)
    flagged_laps = timing.laps("lap_duration", "pit_duration", *FLAG_COLUMNS).where(
        is_neutralised()
    )
    period_type = (
        when(~F.max("under_vsc"), FLAG_CATEGORIES["under_safety_car"])
        .when(~F.max("under_safety_car"), FLAG_CATEGORIES["under_vsc"])
        .otherwise("Both")
    )
    # Gaps and islands: lap number minus row number is constant across consecutive flagged laps.
    period_id = (col("lap_number") - col("place")).alias("period")
    return (
        timing.lap_order.add(flagged_laps, place=row_number())
        .groupBy(*CAR, period_id)
        .agg(
            *alias_columns(
                first_lap=F.min("lap_number"),
                last_lap=F.max("lap_number"),
                kind=period_type,
                pit_stops=count("pit_duration").cast("int"),
                timed_seconds=F.sum(positive_or_null("lap_duration")).cast(
                    TOTAL_SECONDS_TYPE
                ),
            )
        )
        .drop("period")
    )


@job
def safety_car_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Count neutralised races, laps and pit stops per circuit."""
    timing = Timing.of(spark, source).races()
    session_stats = (
        timing.laps("pit_duration", *FLAG_COLUMNS)
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                **{flag: F.max(flag) for flag in FLAG_COLUMNS},
                lap_count=count("*"),
                neutralised_laps=count_if(is_neutralised()),
                pit_stops=count("pit_duration"),
                neutralised_pit_stops=count_if(
                    is_neutralised() & isnotnull("pit_duration")
                ),
            )
        )
    )
    return (
        timing.with_session(session_stats, CIRCUIT_COLUMN)
        .groupBy(CIRCUIT_COLUMN)
        .agg(
            *alias_columns(
                race_count=count("*"),
                races_with_safety_car=count_if("under_safety_car"),
                races_with_vsc=count_if("under_vsc"),
            ),
            *sum_columns("lap_count", "neutralised_laps"),
            safe_divide(F.sum("neutralised_laps"), F.sum("lap_count")).alias(
                "neutralised_share"
            ),
            *sum_columns("pit_stops", "neutralised_pit_stops"),
        )
    )


@job
def unflagged_slow_laps(spark: SparkSession, source: Source) -> DataFrame:
    """Detect likely missed events: race laps where the field was slow but most cars are unflagged."""
    races = Timing.of(spark, source).races()
    laps = races.laps("lap_duration", *FLAG_COLUMNS).where("lap_duration > 0")
    # Duplicate each row with a null lap number to get race-level totals from the same aggregation.
    laps = laps.withColumn("lap_number", explode(array("lap_number", lit(None))))
    group_keys = [*SESSION_KEY, "lap_number"]
    flagged_count = count_if(is_neutralised())
    medians = (
        value_counts(
            laps,
            group_keys,
            "lap_duration",
            races.lap_time_sizes,
            flagged=flagged_count,
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                car_count=F.sum("occurrences"),
                flagged_cars=F.sum("flagged"),
                lap_median_seconds=median("lap_duration").cast(MEDIAN_SECONDS_TYPE),
            )
        )
    )
    car_count = col("car_count")
    lap_median = col("lap_median_seconds")
    race_median = F.max(when(isnull("lap_number"), lap_median))
    return with_group_totals(
        medians, SESSION_KEY, session_median_seconds=race_median
    ).where(
        (car_count >= MIN_CARS_IN_FIELD)
        & (lap_median > col("session_median_seconds") * SLOW_FIELD_FACTOR)
        & (col("flagged_cars") * 2 < car_count)
    )
