"""Prepare the race laps used to train all models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwing.domain import CIRCUIT_COLUMN, SESSION_KEY
from lapwing.models.timing import Timing
from lapwing.operators.skew import with_group_totals

# Later seasons are held out for prediction and never used for training.
LAST_TRAINING_SEASON = 2024


def join_race_context(
    races: Timing, df: DataFrame, lap_column: str = "lap_number"
) -> DataFrame:
    """Add the year, circuit and `race_length` in laps to `df`, keeping only `races` with a year.

    The result is materialized because model fitting reads it more than once.
    """
    enriched = races.with_session(df, "year", CIRCUIT_COLUMN).where("year IS NOT NULL")
    return with_group_totals(enriched, SESSION_KEY, race_length=F.max(lap_column))
