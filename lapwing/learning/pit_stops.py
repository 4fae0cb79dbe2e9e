"""Predict pit stops with a hazard model based on tyre age, laps remaining and safety cars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, lit, log, when

from lapwing.domain import CIRCUIT_COLUMN, COMPOUNDS, FLAG_COLUMNS, LAP_KEY
from lapwing.functions.columns import alias_columns
from lapwing.functions.laps import has_known_compound, is_neutralised
from lapwing.learning.fitting import fit_class_scores
from lapwing.learning.races import LAST_TRAINING_SEASON, join_race_context
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import next_non_null, previous_non_null, so_far
from lapwing.operators.skew import join_lookup, with_group_totals
from lapwing.registry import job

# Laps remaining only affect the stop probability within this many laps of the finish.
_END_OF_RACE_LAPS = 6
# Prior weight, in stops, for shrinking a circuit's tyre life towards the global mean.
_PRIOR_STOPS = 10


def build_tyre_wear_laps(timing: Timing) -> DataFrame:
    """Return laps with compound, flags, `stopped` (pitted after the lap) and `laps_on_tyres`.

    `laps_on_tyres` is a tyre age that tolerates missing rows. It is derived from lap numbers, and
    also resets on a compound change or after a recorded stop, even without a pit-out lap.
    """
    laps = timing.lap_order.add(
        timing.laps("compound", "is_pit_out_lap", "pit_duration", *FLAG_COLUMNS),
        last_stop=previous_non_null(expr("nvl2(pit_duration, lap_number, NULL)")),
        compound_before=previous_non_null("compound"),
        next_pit_out=next_non_null(expr("IF(is_pit_out_lap, lap_number, NULL)")),
    )
    stint_start = expr(
        "IF(is_pit_out_lap OR compound != compound_before, lap_number, 1)"
    )
    return timing.lap_order.add(laps, fitted_on=so_far(F.max, stint_start)).selectExpr(
        *LAP_KEY,
        "compound",
        *FLAG_COLUMNS,
        "next_pit_out - 1 <=> lap_number AS stopped",
        "lap_number - greatest(fitted_on, last_stop) + 1 AS laps_on_tyres",
    )


def estimate_tyre_life_by_circuit(stops: DataFrame) -> DataFrame:
    """Estimate the log ratio of each circuit's tyre life to that of the same compounds overall."""
    stats = stops.groupBy(CIRCUIT_COLUMN, "compound").agg(
        *alias_columns(stops=count("*"), log_ages=F.sum(log("laps_on_tyres")))
    )
    stats = with_group_totals(
        stats, ["compound"], usual=F.sum("log_ages") / F.sum("stops")
    )
    extra_life = expr(
        f"round(sum(log_ages - stops * usual) / (sum(stops) + {_PRIOR_STOPS}), 2)"
    )
    return stats.groupBy(CIRCUIT_COLUMN).agg(extra_life.alias("extra_life"))


@job
def predict_pit_stops(
    spark: SparkSession,
    source: Source,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Predict the probability of a pit stop at the end of each race lap in the held-out seasons.

    Features use only the race length and information available on that lap.
    """
    timing = Timing.of(spark, source).races()
    laps = join_race_context(timing, build_tyre_wear_laps(timing))
    is_training = col("year") <= last_training_season
    circuits = estimate_tyre_life_by_circuit(laps.where(is_training & col("stopped")))
    laps = join_lookup(laps, circuits, [CIRCUIT_COLUMN], "left").fillna(
        0.0, "extra_life"
    )
    features = _build_features()
    laps = laps.withColumns(features)

    no_stop_score, stop_score = fit_class_scores(
        laps.where(is_training), [*features], "stopped", [False, True]
    )
    probability = 1 / (1 + exp(no_stop_score - stop_score))
    return laps.where(~is_training).select(
        *LAP_KEY, "stopped", probability.alias("stop_probability")
    )


def _build_features() -> dict[str, Column]:
    """Build low-cardinality features, so there are few distinct training rows at any data size."""
    log_age = F.round(log("laps_on_tyres") - col("extra_life"), 1)
    laps_remaining = col("race_length") - col("lap_number")
    return {
        **{name.lower(): col("compound") == name for name in COMPOUNDS},
        **{flag: col(flag) for flag in FLAG_COLUMNS},
        "age": log_age,
        "age_if_unknown": when(has_known_compound(), 0).otherwise(log_age),
        "age_if_neutralised": when(is_neutralised(), log_age).otherwise(0),
        "near_finish": greatest(_END_OF_RACE_LAPS - laps_remaining, lit(0)) ** 2,
    }
