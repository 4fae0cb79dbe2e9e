"""Race positions derived from lap start times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, max_by, sequence, struct, when

from lapwing.domain import CAR, SESSION_LAP_KEY, LAP_KEY, SESSION_KEY
from lapwing.functions.clock import millis_between, add_seconds
from lapwing.functions.columns import alias_columns
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import Ordered, previous_non_null, row_number, so_far
from lapwing.registry import job
from lapwing.sources.scratch import materialize

# A rival's pit stop within this many laps is treated as a response to the undercut.
MAX_RESPONSE_LAPS = 3


def compute_running_order(timing: Timing, race_laps: DataFrame) -> DataFrame:
    """Return each car's position and gaps at the start of every lap with a non-null `date_start`."""
    position_window = Ordered(
        SESSION_LAP_KEY,
        ["date_start", "driver_number"],
        timing.raw.crowded(SESSION_LAP_KEY, "laps"),
    )
    ranked = position_window.add(
        race_laps.where("date_start IS NOT NULL").select(*LAP_KEY, "date_start"),
        position=row_number(),
        ahead=previous_non_null(struct("driver_number", "date_start")),
        leader_start=so_far(F.min, "date_start"),
    )
    return ranked.select(
        *LAP_KEY,
        *alias_columns(
            position=col("position").cast("int"),
            driver_ahead="ahead.driver_number",
            gap_to_leader_ms=millis_between("leader_start", "date_start"),
            interval_ms=millis_between("ahead.date_start", "date_start"),
        ),
    )


def finish_aggregates() -> dict[str, Column]:
    """Return aggregates for a car's last lap with a start and a positive duration, and its end time."""
    timed_lap = expr(
        "IF(lap_duration > 0 AND date_start IS NOT NULL, lap_number, NULL)"
    )
    end_time = add_seconds(
        max_by("date_start", timed_lap), max_by("lap_duration", timed_lap)
    )
    return {"last_lap": F.max(timed_lap), "finished_at": end_time}


def classify_finishers(timing: Timing, cars: DataFrame) -> DataFrame:
    """Return the `cars` with non-null `finish_aggregates`, adding position and gap to the winner."""
    sort_keys = [-col("last_lap"), "finished_at", "driver_number"]
    ranked = Ordered(
        SESSION_KEY, sort_keys, timing.raw.crowded(SESSION_KEY, "laps")
    ).add(
        cars.where("last_lap IS NOT NULL"),
        position=row_number(),
        winner=so_far(F.min, struct(*sort_keys, "last_lap")),
    )
    laps_behind = col("winner.last_lap") - col("last_lap")
    gap = when(laps_behind == 0, millis_between("winner.finished_at", "finished_at"))
    return ranked.withColumns(
        {
            "position": col("position").cast("int"),
            "laps_behind": laps_behind,
            "gap_ms": gap,
        }
    ).drop("winner")


@job
def race_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the running order, gaps and places gained at the start of every lap."""
    timing = Timing.of(spark, source).races()
    running_order = compute_running_order(timing, timing.laps("date_start"))
    places_gained = expr(
        "IF(earlier.lap_number = lap_number - 1, earlier.position - position, NULL)"
    )
    return (
        timing.lap_order.add(
            running_order, earlier=previous_non_null(struct("lap_number", "position"))
        )
        .withColumn("places_gained", places_gained)
        .drop("earlier")
    )


@job
def race_classification(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each race's finishing order by laps completed, then by finish time."""
    timing = Timing.of(spark, source).races()
    cars = (
        timing.laps("lap_duration", "date_start")
        .groupBy(*CAR)
        .agg(*alias_columns(**finish_aggregates()))
    )
    output_columns = ["position", "last_lap", "finished_at", "laps_behind", "gap_ms"]
    return classify_finishers(timing, cars).select(*CAR, *output_columns)


@job
def undercut_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Find cars that pitted just before the car ahead, and report whether they gained the position.

    Positions are compared at the start of the lap after the rival's out-lap. All joins are on
    car and lap, so each join key matches only a few rows.
    """
    timing = Timing.of(spark, source).races()
    laps = materialize(timing.laps("is_pit_out_lap", "date_start"))
    running_order = materialize(compute_running_order(timing, laps))
    out_laps = laps.where("is_pit_out_lap").select(*LAP_KEY)

    rivals_ahead = running_order.selectExpr(
        *CAR,
        "bigint(lap_number) + 1 AS lap_number",
        "driver_ahead AS rival_number",
        "interval_ms AS gap_before_ms",
    )
    # Map each lap shortly before an out-lap to the car's first out-lap on or after that lap.
    candidate_laps = sequence(col("rival_lap") - MAX_RESPONSE_LAPS, "rival_lap")
    rival_responses = (
        out_laps.toDF(*SESSION_KEY, "rival_number", "rival_lap")
        .withColumn("lap_number", explode(candidate_laps))
        .groupBy(*SESSION_KEY, "rival_number", "lap_number")
        .agg(F.min("rival_lap").alias("rival_lap"))
        .where("rival_lap > lap_number")
    )

    def get_next_lap_positions(driver_column: str, struct_name: str) -> DataFrame:
        return running_order.select(
            *SESSION_KEY,
            col("driver_number").alias(driver_column),
            (col("lap_number") - 1).alias("rival_lap"),
            struct("position", "gap_to_leader_ms").alias(struct_name),
        )

    return (
        out_laps.join(rivals_ahead, LAP_KEY)
        .join(rival_responses, [*SESSION_KEY, "rival_number", "lap_number"])
        .join(get_next_lap_positions("driver_number", "own"), [*CAR, "rival_lap"])
        .join(
            get_next_lap_positions("rival_number", "rival"),
            [*SESSION_KEY, "rival_number", "rival_lap"],
        )
        .selectExpr(
            *LAP_KEY,
            "rival_number",
            "rival_lap",
            "gap_before_ms",
            "own.gap_to_leader_ms - rival.gap_to_leader_ms AS gap_after_ms",
            "own.position < rival.position AS succeeded",
        )
    )
