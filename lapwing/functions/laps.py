"""Predicates and mappings on lap, stint, event and session columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lapwing.domain import CAR, COMPOUNDS, FLAG_CATEGORIES, UNKNOWN_COMPOUND
from lapwing.functions.columns import all_not_null


def is_valid_lap() -> Column:
    """Return true for publishable raw laps: non-null key columns and a positive lap number."""
    return all_not_null(CAR) & (col("lap_number") > 0)


def is_race() -> Column:
    return col("session_type") == "Race"


def is_neutralised() -> Column:
    return col("under_safety_car") | col("under_vsc")


def is_flag_event() -> Column:
    return col("category").isin(*FLAG_CATEGORIES.values())


def has_known_compound() -> Column:
    return col("compound") != UNKNOWN_COMPOUND


def normalise_compound() -> Column:
    """Upper-case the compound, mapping unrecognised values to UNKNOWN. Whitespace is not trimmed."""
    upper = F.upper("compound")
    return when(upper.isin(COMPOUNDS), upper).otherwise(UNKNOWN_COMPOUND)
