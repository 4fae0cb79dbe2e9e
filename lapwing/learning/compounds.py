"""Classify a run's tyre compound from its length and lap-time trend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from lapwing.domain import CIRCUIT_COLUMN, COMPOUNDS, RUN_KEY, SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.functions.laps import has_known_compound
from lapwing.learning.fitting import fit_class_scores
from lapwing.learning.races import LAST_TRAINING_SEASON, join_race_context
from lapwing.models.runs import MIN_PACE_LAPS_IN_RUN, get_laps_with_pace, summarise_runs
from lapwing.models.timing import Source, Timing
from lapwing.operators.skew import join_lookup
from lapwing.registry import job

# Lap-time differences are in percent (100 * log time). `tanh` limits the influence of outlier runs.
_DERIVED_FEATURES = {
    # A run cut short by the finish is censored, so it is less informative about tyre life.
    "life_if_used_up": "IF(ends_in_pit, life, 0)",
    "wear": "tanh(slope * 4)",
    "race_wear": "tanh(race_slope * 4)",
    "fresh_pace": "tanh((level - race_level) / 3)",
    "share_done": "first_lap / race_length",
    "wetness": "tanh((race_level - dry_level) / 20)",
}
FEATURES = ["life", "race_life", "ends_in_pit", *_DERIVED_FEATURES]

_CIRCUIT_SEASON_KEY = [CIRCUIT_COLUMN, "year"]


def build_run_features(timing: Timing) -> DataFrame:
    """Build features from a linear fit of log lap times for each race run with enough pace laps.

    Includes race-level means and the circuit's best race pace up to that season. To avoid leakage,
    no feature uses the compound or data from later seasons.
    """
    log_time = when(col("is_pace_lap"), log("lap_duration") * 100)
    slope = regr_slope(log_time, "lap_number")
    runs = summarise_runs(
        get_laps_with_pace(timing),
        pace_laps=count_if("is_pace_lap"),
        ends_in_pit=F.max("is_in_lap"),
        life=log(F.max("lap_number") - F.min("lap_number") + 1),
        slope=slope,
        level=regr_intercept(log_time, "lap_number") + slope * F.min("lap_number"),
    )
    runs = join_race_context(timing, runs, "last_lap").where(
        col("pace_laps") >= MIN_PACE_LAPS_IN_RUN
    )
    race_stats = runs.groupBy(*SESSION_KEY, *_CIRCUIT_SEASON_KEY).agg(
        *alias_columns(
            race_slope=avg("slope"),
            race_level=avg("level"),
            race_life=avg("life"),
        )
    )
    running_min = F.min(F.min("race_level")).over(
        Window.partitionBy(CIRCUIT_COLUMN).orderBy("year")
    )
    circuit_baselines = race_stats.groupBy(*_CIRCUIT_SEASON_KEY).agg(
        running_min.alias("dry_level")
    )
    race_stats = join_lookup(race_stats, circuit_baselines, _CIRCUIT_SEASON_KEY).drop(
        *_CIRCUIT_SEASON_KEY
    )
    return join_lookup(runs, race_stats, SESSION_KEY)


@job
def infer_unknown_compounds(
    spark: SparkSession,
    source: Source,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Predict unknown compounds for race runs from their length and pace.

    Labelled runs after `last_training_season` are also included, so predictions can be evaluated
    against the recorded compounds.
    """
    runs = build_run_features(Timing.of(spark, source).races())
    runs = runs.withColumns(
        {name: expr(sql) for name, sql in _DERIVED_FEATURES.items()}
    )
    is_training = (col("year") <= last_training_season) & has_known_compound()
    scores = fit_class_scores(runs.where(is_training), FEATURES, "compound", COMPOUNDS)
    candidates = (
        struct(*alias_columns(score=score, name=lit(compound)))
        for score, compound in zip(scores, COMPOUNDS)
    )
    return runs.where(~is_training).select(
        *RUN_KEY,
        *alias_columns(
            recorded_compound="compound",
            predicted_compound=greatest(*candidates)["name"],
        ),
    )
