"""Season statistics for each driver.

Laps are pre-aggregated per car, so the join on the session key shuffles one row per car instead of
one per lap. Metrics that depend on a missing lap column are omitted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from lapwing.domain import CAR, DRIVER_SEASON_KEY, DRY_COMPOUNDS, FLAG_COLUMNS
from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.functions.durations import rounded_mean
from lapwing.functions.laps import is_race
from lapwing.models.sessions import with_session
from lapwing.operators.frames import create_literal_df
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, to_ddl

# Per-car aggregate expressions, keyed by the lap column they require.
_TOTALS = {
    "lap_duration": {
        "timed_laps": "count(lap_duration)",
        "lap_seconds": "sum(lap_duration)",
        "fastest_lap_seconds": "min(lap_duration)",
    },
    "pit_duration": {
        "total_pit_stops": "count(pit_duration)",
        "pit_seconds": "sum(pit_duration)",
    },
    **{flag: {f"laps_{flag}": f"count_if({flag})"} for flag in FLAG_COLUMNS},
    "compound": {
        f"{name.lower()}_lap_count": f"count_if(compound = '{name}')"
        for name in DRY_COMPOUNDS
    },
}
# Maps each published mean to its (numerator, denominator) totals.
_MEANS = {
    "avg_lap_duration_seconds": ("lap_seconds", "timed_laps"),
    "avg_pit_duration_seconds": ("pit_seconds", "total_pit_stops"),
}

SUMMARY_INPUT_COLUMNS = tuple(_TOTALS)


def car_totals(laps: DataFrame) -> DataFrame:
    """Aggregate laps to one row per car, with the totals needed for the season summary."""
    totals = {
        name: expr(aggregate)
        for column in laps.columns
        for name, aggregate in _TOTALS.get(column, {}).items()
    }
    return laps.groupBy(*CAR).agg(*alias_columns(laps=count("*"), **totals))


def get_car_totals_schema(spark: SparkSession) -> dict[str, str]:
    """Return the schema of `car_totals` when all published lap columns are present."""
    return dict(
        car_totals(
            create_literal_df(spark, [], to_ddl(PUBLISHED_SCHEMAS["lap_times"]))
        ).dtypes
    )


def aggregate_season_totals(cars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate `car_totals` by driver and year. All but `total_laps` cover races only."""

    def aggregate_races(name: str) -> Column:
        agg_func = F.min if name == "fastest_lap_seconds" else F.sum
        return agg_func(when(is_race(), col(name)))

    totals = {name: aggregate_races(name) for name in cars.columns if name not in CAR}
    totals |= {"total_race_laps": totals.pop("laps"), "total_laps": F.sum("laps")}
    return (
        with_session(cars, sessions, "year", "session_type")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(*alias_columns(**totals))
    )


def season_stats(drivers: DataFrame, cars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add lap count, pace, pit stop, safety car and tyre usage metrics to each row of `drivers`."""
    season_totals = aggregate_season_totals(cars, sessions)
    total_columns = set(season_totals.columns) - set(DRIVER_SEASON_KEY)
    metrics = {}
    for name, data_type in PUBLISHED_SCHEMAS["driver_season_stats"].items():
        if name in total_columns:
            metrics[name] = (
                coalesce_zero(name).cast("int") if data_type == "int" else name
            )
        elif name in _MEANS and _MEANS[name][0] in total_columns:
            metrics[name] = rounded_mean(*_MEANS[name])
    return drivers.join(season_totals, DRIVER_SEASON_KEY, "left").select(
        *drivers.columns, *alias_columns(**metrics)
    )
