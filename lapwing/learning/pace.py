"""Model the effect of fuel and tyres on race pace, and predict the remaining lap times of a race.

    log(lap time) = car fixed effect
                  + fuel x race progress
                  + offset[compound]
                  + wear[compound] x severity[circuit] x tyre age

Variables are demeaned per car before fitting, so the car fixed effect, which absorbs the driver,
circuit length and weather, is never estimated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, greatest, least, lit, log, median

from lapwing.domain import CAR, CIRCUIT_COLUMN, COMPOUNDS, LAP_KEY, PUBLISHED_COMPOUNDS
from lapwing.functions.columns import map_lookup, alias_columns
from lapwing.functions.durations import unrounded_mean
from lapwing.learning.fitting import solve_least_squares, moment_sums, sum_of_products
from lapwing.learning.races import LAST_TRAINING_SEASON, join_race_context
from lapwing.models.runs import get_laps_with_pace
from lapwing.models.timing import Source, Timing
from lapwing.operators.ordered import so_far
from lapwing.operators.skew import join_lookup
from lapwing.registry import job
from lapwing.sources.scratch import materialize

OPENING_LAPS = 3

# Shrinks each circuit's severity towards 1, with a prior weight of about 100 laps.
_SEVERITY_PRIOR = 0.005
# Pace laps are within 7% of each other, so the predicted change is clipped to this limit.
_MAX_CHANGE = 0.07


@dataclass(frozen=True)
class PaceModel:
    """Coefficients for log lap time, and the typical life of each compound in laps.

    Offsets are relative to UNKNOWN. `circuits` holds the `severity` of each training circuit.
    """

    fuel: float
    offset: dict[str, float]
    wear: dict[str, float]
    life: dict[str, float]
    circuits: DataFrame

    def with_severity(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self.circuits, [CIRCUIT_COLUMN], "left").fillna(
            1.0, "severity"
        )

    def effect(self) -> Column:
        """Return a lap's fuel and tyre effect. Requires `join_race_context` and `with_severity`."""
        wear = (
            map_lookup(self.wear, "compound")
            * col("severity")
            * _capped_tyre_age(self.life)
        )
        return self.fuel * _race_progress() + map_lookup(self.offset, "compound") + wear


def fit_pace_model(pace_laps: DataFrame) -> PaceModel:
    """Fit the global coefficients, then each circuit's relative tyre wear severity."""
    # On average, a lap is driven halfway through the life of its tyres.
    compound_life = pace_laps.groupBy("compound").agg(avg("tyre_age") * 2)
    tyre_life = dict.fromkeys(PUBLISHED_COMPOUNDS, 0.0) | dict(compound_life.collect())

    features = {"fuel": _race_progress()}
    for name in COMPOUNDS:
        features[f"offset_{name}"] = expr(f"IF(compound = '{name}', 1, 0)")
    for name in PUBLISHED_COMPOUNDS:
        features[f"wear_{name}"] = expr(f"IF(compound = '{name}', age, 0)")
    columns = [*features, "log_time"]
    laps = pace_laps.withColumn("age", _capped_tyre_age(tyre_life)).select(
        *CAR, CIRCUIT_COLUMN, *alias_columns(**features, log_time=log("lap_duration"))
    )
    car_means = laps.groupBy(*CAR).agg(
        *(expr(f"avg({name}) AS mean_{name}") for name in columns)
    )
    centred = join_lookup(laps, car_means, CAR).selectExpr(
        CIRCUIT_COLUMN, *(f"{name} - mean_{name} AS {name}" for name in columns)
    )
    circuit_moments = materialize(
        centred.groupBy(CIRCUIT_COLUMN).agg(*moment_sums(columns))
    )
    weights = solve_least_squares(circuit_moments, list(features), "log_time")

    wear = {name: weight for name, weight in weights.items() if name.startswith("wear")}
    residual = {"log_time": 1.0} | {name: -weight for name, weight in weights.items()}
    severity = 1 + sum_of_products(wear, residual) / (
        sum_of_products(wear, wear) + _SEVERITY_PRIOR
    )
    return PaceModel(
        fuel=weights["fuel"],
        offset={
            name: weights.get(f"offset_{name}", 0.0) for name in PUBLISHED_COMPOUNDS
        },
        wear={name: weights[f"wear_{name}"] for name in PUBLISHED_COMPOUNDS},
        life=tyre_life,
        circuits=circuit_moments.select(
            CIRCUIT_COLUMN, F.round(severity, 4).alias("severity")
        ),
    )


@job
def predict_lap_times(
    spark: SparkSession,
    source: Source,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Predict race lap times in the held-out seasons from each car's first three pace laps.

    `baseline_seconds`, the mean of those opening laps, is the baseline prediction. The model uses
    their median instead, so a single lap in traffic does not bias the whole race.
    """
    timing = Timing.of(spark, source).races()
    laps = timing.lap_order.add(
        get_laps_with_pace(timing),
        pace_place=so_far(F.sum, col("is_pace_lap").cast("int")),
    ).select(
        *LAP_KEY, "lap_duration", "compound", "tyre_age", "is_pace_lap", "pace_place"
    )
    laps = join_race_context(timing, laps).where("is_pace_lap")
    is_training = col("year") <= last_training_season
    is_opening = col("pace_place") <= OPENING_LAPS

    model = fit_pace_model(laps.where(is_training))
    test_laps = model.with_severity(laps.where(~is_training)).withColumn(
        "effect", model.effect()
    )
    opening_stats = (
        test_laps.where(is_opening)
        .groupBy(*CAR)
        .agg(
            *alias_columns(
                baseline_seconds=unrounded_mean("lap_duration"),
                level=median(log("lap_duration") - col("effect")),
            )
        )
    )
    log_change = col("level") + col("effect") - log("baseline_seconds")
    log_change = least(greatest(log_change, lit(-_MAX_CHANGE)), lit(_MAX_CHANGE))
    return join_lookup(test_laps.where(~is_opening), opening_stats, CAR).select(
        *LAP_KEY,
        col("lap_duration").alias("actual_seconds"),
        "baseline_seconds",
        (col("baseline_seconds") * exp(log_change)).alias("predicted_seconds"),
    )


def _race_progress() -> Column:
    return col("lap_number") / col("race_length")


def _capped_tyre_age(tyre_life: dict[str, float]) -> Column:
    """Cap tyre age at the compound's life, since higher ages usually mean a missing pit-out lap."""
    return least("tyre_age", map_lookup(tyre_life, "compound"))
