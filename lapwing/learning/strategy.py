"""Recommend pit stop laps and tyre compounds for a dry race at each circuit."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    mode,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
)

from lapwing.domain import CIRCUIT_COLUMN, DRY_COMPOUNDS, SESSION_KEY
from lapwing.functions.columns import map_lookup, alias_columns, coalesce_zero
from lapwing.functions.durations import unrounded_mean
from lapwing.functions.laps import is_neutralised
from lapwing.learning.pace import PaceModel, fit_pace_model
from lapwing.models.runs import get_laps_with_pace
from lapwing.models.timing import Source, Timing
from lapwing.operators.skew import with_group_totals
from lapwing.registry import job
from lapwing.sources.scratch import materialize

# Minimum number of distinct stop counts to compare, if the race is long enough.
STOP_COUNTS = 4
MIN_STINT_LAPS = 3
# Wear is not extrapolated beyond this multiple of a compound's typical life.
MAX_TYRE_LIFE_FACTOR = 1.25
# Total width, in laps, of the window in which a planned stop can move to use a safety car.
PIT_WINDOW_LAPS = 5


def compute_circuit_conditions(races: DataFrame, laps: DataFrame) -> DataFrame:
    """Estimate each circuit's typical `race_laps`, dry `lap_seconds` and expected pit stop loss.

    Stop loss is the time lost on the in-lap and out-lap relative to cars that stay out. It is
    measured separately for racing and neutralised laps, then weighted by `safety_car_chance`,
    the probability of a neutralised lap within the pit window.

    Returns one row per circuit in `races`. Circuits with only wet races use their wet pace. Missing
    estimates are imputed with the mean of the other circuits and listed in `pooled_estimates`.
    """
    # No stop or safety car doubles a car's best lap time; such outliers are repairs or timing errors.
    is_valid_lap = expr(
        "lap_number > 1 AND lap_duration / best_clean_time BETWEEN 0.5 AND 2"
    )

    def mean_lap_time(condition: str) -> Column:
        return unrounded_mean(when(is_valid_lap & expr(condition), col("lap_duration")))

    non_pit_time = mean_lap_time("NOT (is_in_lap OR is_pit_out_lap)")
    lap_stats = laps.groupBy(CIRCUIT_COLUMN, *SESSION_KEY, "lap_number").agg(
        *alias_columns(
            neutralised=avg(is_neutralised().cast("int")) >= 0.5,
            dry_pace=mean_lap_time(
                f"is_pace_lap AND compound IN {tuple(DRY_COMPOUNDS)}"
            ),
            any_pace=mean_lap_time("is_pace_lap"),
            in_loss=mean_lap_time("is_in_lap AND NOT is_pit_out_lap") - non_pit_time,
            out_loss=mean_lap_time("is_pit_out_lap AND NOT is_in_lap") - non_pit_time,
        )
    )

    def mean_stop_loss(condition: str) -> Column:
        return expr(
            f"avg(IF({condition}, in_loss, NULL)) + avg(IF({condition}, out_loss, NULL))"
        )

    safety_car_chance = 1 - (1 - avg(col("neutralised").cast("int"))) ** PIT_WINDOW_LAPS
    racing_loss = mean_stop_loss("NOT neutralised")
    # Stopping under a safety car is optional, so the saving is never negative.
    safety_car_saving = greatest(racing_loss - mean_stop_loss("neutralised"), lit(0))
    # Count distinct lap numbers so that a corrupt value cannot inflate the race length.
    lap_stats = with_group_totals(
        lap_stats, SESSION_KEY, race_laps=count("*"), last_lap=F.max("lap_number")
    )
    laps_at_finish = expr("IF(lap_number = last_lap, race_laps, NULL)")
    estimates = {
        "race_laps": mode(laps_at_finish, deterministic=True).cast("int"),
        "lap_seconds": F.round(coalesce(avg("dry_pace"), avg("any_pace")), 3),
        "stop_loss_seconds": F.round(
            racing_loss - safety_car_chance * safety_car_saving, 3
        ),
        "safety_car_chance": F.round(safety_car_chance, 4),
    }
    circuit_stats = lap_stats.groupBy(CIRCUIT_COLUMN).agg(
        *alias_columns(races_seen=count(laps_at_finish), **estimates)
    )
    circuits = materialize(
        races.select(CIRCUIT_COLUMN)
        .distinct()
        .join(circuit_stats, CIRCUIT_COLUMN, "left")
    )
    pooled_means = circuits.agg(
        *(coalesce_zero(F.round(avg(name), 3)).alias(name) for name in estimates)
    )
    imputed_names = concat_ws(",", *(when(isnull(name), name) for name in estimates))
    return circuits.select(
        CIRCUIT_COLUMN,
        imputed_names.alias("pooled_estimates"),
        "races_seen",
        *estimates,
    ).fillna({"races_seen": 0, **pooled_means.first().asDict()})


def plan_race_strategies(circuits: DataFrame, model: PaceModel) -> DataFrame:
    """Optimise every feasible tyre plan for the circuits from `compute_circuit_conditions`.

    The cost of a candidate lap increases with tyre age, so greedily selecting the cheapest laps is
    optimal. Fuel cost is the same for all plans and stint order does not matter, so stints are
    listed softest first. `lost_seconds` is the time lost to tyres and stops, relative to a race
    on the fastest compound with no wear.
    """
    max_stint_laps = _get_max_stint_laps(model)
    offset = map_lookup(model.offset, "compound") - min(
        map(model.offset.get, max_stint_laps)
    )
    wear = greatest(map_lookup(model.wear, "compound") * col("severity"), lit(0))
    candidate_laps = (
        _enumerate_tyre_plans(model.with_severity(circuits), max_stint_laps)
        .select("*", posexplode("sets").alias("hardness", "stints"))
        .where("stints > 0")
        .withColumn("compound", lit(DRY_COMPOUNDS)[col("hardness")])
        .withColumn(
            "age", explode(sequence(lit(1), map_lookup(max_stint_laps, "compound")))
        )
        .withColumn("cost", (offset + wear * col("age")) * col("lap_seconds"))
    )
    # Each plan has one row per compound and age, so window partitions stay small.
    cost_window = Window.partitionBy(CIRCUIT_COLUMN, "sets").orderBy(
        col("age") > MIN_STINT_LAPS, "cost", "age", "hardness"
    )
    laps_remaining = (
        col("race_laps") - F.sum("stints").over(cost_window) + col("stints")
    )
    compound_totals = (
        candidate_laps.withColumn("laps", least("stints", laps_remaining))
        .where("laps > 0")
        .groupBy(
            *circuits.columns, "sets", "stop_count", "hardness", "compound", "stints"
        )
        .agg(*alias_columns(laps=F.sum("laps"), cost=F.sum(col("cost") * col("laps"))))
        .withColumn("laps_done", F.sum("laps").over(cost_window.orderBy("hardness")))
    )
    # Split each compound's laps evenly across its stints.
    start_laps = "transform(sequence(0, stints - 1), n -> laps_done - laps + 1 + n * laps div stints)"
    compound_stints = expr(
        f"struct(hardness, array_repeat(compound, stints) AS tyres, {start_laps} AS starts)"
    )
    total_loss = F.sum("cost") + col("stop_count") * col("stop_loss_seconds")
    return (
        compound_totals.groupBy(*circuits.columns, "sets", "stop_count")
        .agg(
            *alias_columns(
                runs=sort_array(collect_list(compound_stints)),
                lost_seconds=F.round(total_loss, 3),
                lasts=expr("sum(laps) = race_laps AND sum(stints) > stop_count"),
            )
        )
        .where("lasts")
        .selectExpr(
            *circuits.columns,
            "array_join(flatten(runs.tyres), '-') AS strategy",
            "stop_count",
            "nullif(array_join(slice(flatten(runs.starts), 2, stop_count), ','), '') AS stop_laps",
            "lost_seconds",
        )
    )


@job
def recommend_race_strategy(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend the best dry strategy for each circuit and stop count, ranked by time lost.

    Tyre wear, compound offsets, pit stop loss and safety car probability are all estimated from
    historical races. As in `race_strategies`, `stop_laps` lists the out-laps.
    """
    timing = Timing.of(spark, source).races()
    laps = timing.with_session(
        get_laps_with_pace(timing).drop("pit_duration", "run_number"), CIRCUIT_COLUMN
    )
    laps = with_group_totals(laps, SESSION_KEY, race_length=F.max("lap_number"))
    circuits = compute_circuit_conditions(timing.sessions, laps)
    plans = plan_race_strategies(circuits, fit_pace_model(laps.where("is_pace_lap")))

    def ranking_window(*partition_columns: str) -> WindowSpec:
        return Window.partitionBy(*partition_columns).orderBy(
            "lost_seconds", "strategy"
        )

    gap_to_best = col("lost_seconds") - first("lost_seconds").over(
        ranking_window(CIRCUIT_COLUMN)
    )
    return (
        plans.withColumn(
            "place", row_number().over(ranking_window(CIRCUIT_COLUMN, "stop_count"))
        )
        .where("place = 1")
        .select(
            CIRCUIT_COLUMN,
            row_number().over(ranking_window(CIRCUIT_COLUMN)).alias("rank"),
            "strategy",
            "stop_count",
            "stop_laps",
            "lost_seconds",
            F.round(gap_to_best, 3).alias("seconds_behind_best"),
            *(name for name in circuits.columns if name != CIRCUIT_COLUMN),
        )
    )


def _get_max_stint_laps(model: PaceModel) -> dict[str, int]:
    """Return the maximum stint length for each observed dry compound.

    If none was observed, every dry compound uses the longest life among the other compounds.
    """
    tyre_life = {name: model.life[name] for name in DRY_COMPOUNDS if model.life[name]}
    tyre_life = tyre_life or dict.fromkeys(DRY_COMPOUNDS, max(model.life.values()))
    # Allowing stints this long ensures that a race of any length can be split into stints.
    lower_bound = 2 * MIN_STINT_LAPS - 1
    return {
        name: max(math.floor(life * MAX_TYRE_LIFE_FACTOR), lower_bound)
        for name, life in tyre_life.items()
    }


def _enumerate_tyre_plans(
    circuits: DataFrame, max_stint_laps: dict[str, int]
) -> DataFrame:
    """Return one row per circuit and plan, with `stop_count` and the `sets` of each dry compound.

    Stint counts range from the number needed on the most durable compound to the number needed on
    the least durable. Any two compounds can be mixed freely, with at most one stint on the third.
    """
    min_stints = f"greatest(ceil(race_laps / {max(max_stint_laps.values())}), 2)"
    max_stints = f"greatest(ceil(race_laps / {min(max_stint_laps.values())}), {min_stints} + {STOP_COUNTS - 1})"
    stint_limit = f"greatest(race_laps div {MIN_STINT_LAPS}, 1)"
    stop_counts = f"sequence(int(least({min_stints}, {stint_limit}) - 1), int(least({max_stints}, {stint_limit}) - 1))"
    compound_mixes = """transform(sequence(0, stop_count + 1), n -> array(
        array(0, n, stop_count + 1 - n), array(1, n, stop_count - n),
        array(n, 0, stop_count + 1 - n), array(n, 1, stop_count - n),
        array(n, stop_count + 1 - n, 0), array(n, stop_count - n, 1)))"""
    return (
        circuits.withColumn("stop_count", explode(expr(stop_counts)))
        .withColumn("sets", explode(array_distinct(flatten(expr(compound_mixes)))))
        .where("array_min(sets) >= 0")
    )
