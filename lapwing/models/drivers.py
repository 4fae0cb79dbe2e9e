"""Resolve the driver name and team for each driver number.

Records with a team take precedence over newer ones without, since guest entries often omit it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, max_by, struct

from lapwing.domain import CAR, DRIVER_SEASON_KEY
from lapwing.functions.columns import all_not_null, alias_columns
from lapwing.models.sessions import with_session
from lapwing.operators.frames import get_top_row_per_key


def get_car_teams(drivers: DataFrame) -> DataFrame:
    """Return each car's team in its session, from the latest record with a non-null team."""
    with_team = drivers.where(all_not_null([*CAR, "team_name"]))
    return get_top_row_per_key(with_team, CAR, ["row_id"], ["team_name"])


def driver_seasons(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one record per driver and season with its session count, even if it has no team."""
    has_team = isnotnull("team_name")
    records = drivers.where(all_not_null(CAR)).withColumnRenamed(
        "full_name", "driver_name"
    )
    cars = get_top_row_per_key(
        records, CAR, [has_team, "row_id"], ["driver_name", "team_name"]
    )
    preferred_record = max_by(
        struct("session_key", "driver_name", "team_name"),
        struct(has_team, "session_key"),
    )
    return (
        with_session(cars, sessions, "year")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(*alias_columns(chosen=preferred_record, session_count=count("*")))
        .select(*DRIVER_SEASON_KEY, "chosen.*", "session_count")
    )


def get_season_drivers(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the name and team per driver and season, excluding seasons with no team."""
    resolved = driver_seasons(drivers, sessions).where("team_name IS NOT NULL")
    return resolved.select(*DRIVER_SEASON_KEY, "driver_name", "team_name")
