"""Driver ratings that control for car, circuit and conditions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log,
)

from lapwing.domain import CAR, DRIVER_SEASON_KEY, SESSION_KEY
from lapwing.functions.columns import alias_columns, coalesce_zero, sum_if, sum_columns
from lapwing.functions.durations import MEDIAN_SECONDS_TYPE, min_positive
from lapwing.models.drivers import get_car_teams
from lapwing.models.runs import get_laps_with_pace, median_pace
from lapwing.models.timing import Source, Timing
from lapwing.operators.pairs import generate_group_pairs
from lapwing.operators.quantiles import median, value_counts
from lapwing.operators.skew import join_lookup
from lapwing.registry import job
from lapwing.sources.scratch import materialize

RATING_ITERATIONS = 20
EFFECT_ITERATIONS = 10

_ITERATIONS_PER_CHECKPOINT = 5
_DRIVER_PAIR_KEY = ["driver_a", "driver_b"]


def build_qualifying_head_to_heads(timing: Timing) -> DataFrame:
    """Pair teammates who set a time in each qualifying session; `gap` is b's best lap minus a's."""
    qualifying = timing.only("Qualifying")
    best_laps = (
        qualifying.laps("lap_duration")
        .groupBy(*CAR)
        .agg(min_positive("lap_duration").alias("best"))
        .where("best IS NOT NULL")
        .join(get_car_teams(timing.raw["drivers"]), CAR)
    )
    best_laps = qualifying.with_session(best_laps, "year")
    pairs = generate_group_pairs(
        best_laps, [*SESSION_KEY, "team_name"], "driver_number"
    )
    return pairs.selectExpr(
        "a.year",
        "team_name",
        "a.driver_number AS driver_a",
        "b.driver_number AS driver_b",
        "b.best - a.best AS gap",
    )


def fit_ratings(head_to_heads: DataFrame, iterations: int) -> DataFrame:
    """Fit Bradley-Terry strengths to the output of `build_qualifying_head_to_heads`.

    Uses Hunter's minorise-maximise update. Each driver gets a prior of one win and one loss against
    a strength of 1, which keeps unbeaten drivers' ratings finite and fixes the scale.

    Pairs are materialized once, with one row for each of the two drivers. Each iteration joins the
    ratings to them and sums, so partial aggregation avoids skew from drivers with many opponents.
    """
    gap = col("gap")
    pairs = head_to_heads.groupBy(*_DRIVER_PAIR_KEY).agg(
        *alias_columns(a=count_if(gap > 0), b=count_if(gap < 0))
    )
    exploded_pairs = materialize(
        pairs.withColumn("driver_number", explode(array(*_DRIVER_PAIR_KEY)))
    )

    def update_ratings(ratings: DataFrame) -> DataFrame:
        rated_pairs = join_lookup(
            exploded_pairs, ratings, ["driver_number"], "left"
        ).fillna(1.0, "rating")
        pair_rating_exprs = (
            f"max(IF(driver_number = driver_{side}, rating, NULL)) AS of_{side}"
            for side in "ab"
        )
        rating = expr("(sum(wins) + 1) / (2 / (max(own) + 1) + sum(weight)) AS rating")
        return (
            rated_pairs.groupBy(*_DRIVER_PAIR_KEY, "a", "b")
            .agg(*map(expr, pair_rating_exprs))
            .selectExpr(
                "stack(2, driver_a, a, b, of_a, driver_b, b, a, of_b)"
                " AS (driver_number, wins, losses, own)",
                "(a + b) / (of_a + of_b) AS weight",
            )
            .groupBy("driver_number")
            .agg(*sum_columns("wins", "losses"), rating)
        )

    return _iterate(
        update_ratings,
        exploded_pairs.selectExpr("driver_number", "1D AS rating").limit(0),
        iterations,
    )


def fit_pace_effects(observations: DataFrame, iterations: int) -> DataFrame:
    """Decompose each car's `log_pace` in `observations` into session and driver-season effects.

    The effects are fitted alternately. Driver effects are shrunk towards zero by a prior equivalent
    to one extra average race.
    """
    observations = materialize(observations)

    def update_effects(driver_effects: DataFrame) -> DataFrame:
        session_effects = (
            join_lookup(observations, driver_effects, DRIVER_SEASON_KEY, "left")
            .groupBy(*SESSION_KEY)
            .agg(avg(col("log_pace") - coalesce_zero("effect")).alias("session_effect"))
        )
        effect = expr("sum(log_pace - session_effect) / (count(*) + 1)")
        return (
            join_lookup(observations, session_effects, SESSION_KEY)
            .groupBy(*DRIVER_SEASON_KEY)
            .agg(*alias_columns(race_count=count("*"), effect=effect))
        )

    initial_effects = observations.select(
        *DRIVER_SEASON_KEY, lit(0.0).alias("effect")
    ).limit(0)
    return _iterate(update_effects, initial_effects, iterations)


@job
def teammate_head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    """Compute qualifying head-to-head wins and the median gap per season and pair of teammates."""
    group_keys = ["year", "team_name", *_DRIVER_PAIR_KEY]
    return (
        value_counts(
            build_qualifying_head_to_heads(Timing.of(spark, source)), group_keys, "gap"
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                duels=F.sum("occurrences"),
                wins_a=sum_if(col("gap") > 0, "occurrences"),
                wins_b=sum_if(col("gap") < 0, "occurrences"),
                median_gap_seconds=median("gap").cast(MEDIAN_SECONDS_TYPE),
            )
        )
    )


@job
def driver_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Rate drivers on qualifying head-to-heads, adjusting for the strength of their teammates."""
    return fit_ratings(
        build_qualifying_head_to_heads(Timing.of(spark, source)), RATING_ITERATIONS
    )


@job
def driver_pace_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a race pace index per driver-season, adjusted for circuit and weather; below 100 is fast."""
    timing = Timing.of(spark, source).races()
    pace_laps = get_laps_with_pace(timing).where("is_pace_lap")
    car_paces = pace_laps.groupBy(*CAR).agg(log(median_pace()).alias("log_pace"))
    observations = timing.with_session(car_paces, "year").where("year IS NOT NULL")
    return fit_pace_effects(observations, EFFECT_ITERATIONS).select(
        *DRIVER_SEASON_KEY, "race_count", (exp("effect") * 100).alias("pace_index")
    )


def _iterate(
    update: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        state = update(state)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            state = materialize(state)
    return state
