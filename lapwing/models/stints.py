"""Resolve the active tyre compounds for each lap without a range join.

Stints are interleaved with a car's laps at their start lap. A compound is active on a lap if the
running maximum of its stints' end laps is at least that lap's number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from lapwing.domain import CAR, PUBLISHED_COMPOUNDS
from lapwing.functions.columns import all_not_null
from lapwing.operators.ordered import WindowFunction, so_far

_COMPOUND_END_LAP_COLUMNS = {
    name: f"{name.lower()}_reach" for name in sorted(PUBLISHED_COMPOUNDS)
}


def get_stint_starts(stints: DataFrame) -> DataFrame:
    """Return stints with a valid lap range, with the start lap (at least 1) as `lap_number`."""
    return (
        stints.where(all_not_null([*CAR, "lap_start"]))
        .withColumn("lap_number", greatest("lap_start", lit(1)))
        .where("lap_number <= lap_end")
    )


def build_compound_end_lap_windows() -> dict[str, WindowFunction]:
    """Build a running maximum of `lap_end` for each mapped `compound`.

    Apply these to the union of a car's laps and the output of `get_stint_starts`.
    """
    return {
        end_lap_col: so_far(F.max, expr(f"IF(compound = '{compound}', lap_end, NULL)"))
        for compound, end_lap_col in _COMPOUND_END_LAP_COLUMNS.items()
    }


def build_active_compound_columns() -> list[Column]:
    """Build one column per compound, alphabetically: its name if active on the lap, else null.

    Requires the columns from `build_compound_end_lap_windows`.
    """
    return [
        expr(f"IF({end_lap_col} >= lap_number, '{compound}', NULL)")
        for compound, end_lap_col in _COMPOUND_END_LAP_COLUMNS.items()
    ]
