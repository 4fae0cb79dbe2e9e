"""Incrementally update the lap table and the season summary.

Every input to a lap, including adjacent laps and events, shares the lap's session key. A load
therefore affects only the sessions it contains rows for, and those sessions are fully rebuilt.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, struct, when

from lapwing.domain import LAP_KEY, SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.models.laps import MEASURES
from lapwing.models.seasons import (
    SUMMARY_INPUT_COLUMNS,
    get_car_totals_schema,
    car_totals,
    season_stats,
)
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.registry import job
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, SESSION_RANGE_TABLES
from lapwing.sources.scratch import materialize
from lapwing.sources.warehouse import Warehouse

LAP_INPUTS = ["sessions", *SESSION_RANGE_TABLES]

START_OF_2025 = datetime(2025, 1, 1, tzinfo=UTC)
START_OF_2026 = datetime(2026, 1, 1, tzinfo=UTC)

_LEDGER_SCHEMA = {
    "session_key": "bigint",
    "table_name": "string",
    "row_count": "bigint",
    "last_loaded_at": "timestamp",
}


class IncrementalTable:
    """A table built per session by `derive`, with a ledger that tracks the applied loads.

    The inputs load independently, so no single watermark separates processed rows from new ones.
    Instead, the ledger records the row count and latest load time per session and input table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: Mapping[str, str],
        derive: Callable[[Timing], DataFrame],
    ):
        self.table = warehouse.growing_table(
            f"incremental.{name}", columns, key=SESSION_KEY
        )
        self.ledger = warehouse.growing_table(
            f"incremental.{name}_loads", _LEDGER_SCHEMA, SESSION_KEY
        )
        self.derive = derive

    def apply(self, raw: RawTables, cutoff: datetime | None = None) -> DataFrame | None:
        """Rebuild changed sessions, using only rows loaded before `cutoff` if it is given.

        Returns the rebuilt rows, or None if there is nothing to apply. The ledger is committed
        last, so if a run fails just before that, a retry rebuilds and overwrites the same sessions.
        """
        applied_loads = self.ledger.read()
        if cutoff is not None:
            if not applied_loads.where(col("last_loaded_at") >= cutoff).isEmpty():
                return None
            raw = raw.where(col("loaded_at") < cutoff)
        loads = materialize(_summarise_loads_per_session(raw))
        unmatched_loads = (
            loads.unionByName(applied_loads)
            .groupBy(*_LEDGER_SCHEMA)
            .count()
            .where("count = 1")
        )
        changed_keys = materialize(unmatched_loads.select(*SESSION_KEY).distinct())
        if changed_keys.isEmpty():
            return None
        inputs = raw.of_sessions(changed_keys) if self.ledger.exists() else raw
        rebuilt_df = self.table.commit(
            self.derive(Timing(inputs)), cleared=changed_keys
        )
        self.ledger.commit(
            loads.join(changed_keys, SESSION_KEY, "left_semi"), cleared=changed_keys
        )
        return rebuilt_df

    def catch_up(self, raw: RawTables, cutoffs: Sequence[datetime] = ()) -> DataFrame:
        """Apply all pending loads in batches split at `cutoffs` and return the updated table."""
        for cutoff in [*sorted(cutoffs), None]:
            self.apply(raw, cutoff)
        return self.table.read()


def get_incremental_laps_table(warehouse: Warehouse) -> IncrementalTable:
    columns = PUBLISHED_SCHEMAS["lap_times"]
    return IncrementalTable(
        warehouse, "lap_times", columns, lambda timing: timing.laps(*MEASURES)
    )


def get_incremental_car_totals_table(warehouse: Warehouse) -> IncrementalTable:
    return IncrementalTable(
        warehouse,
        "car_totals",
        get_car_totals_schema(warehouse.spark),
        lambda timing: car_totals(timing.laps(*SUMMARY_INPUT_COLUMNS)),
    )


def get_updated_sessions(raw: RawTables, since: datetime) -> DataFrame:
    """Return the keys of sessions with any input row loaded at or after `since`."""
    recent_raw = raw.where(col("loaded_at") >= since)
    keys = union_all(recent_raw[name].select(*SESSION_KEY) for name in LAP_INPUTS)
    return materialize(keys.dropna().distinct())


def get_lap_changes(old_laps: DataFrame, new_laps: DataFrame) -> DataFrame:
    """Return the laps inserted or updated in `new_laps`, listing each update's changed columns."""
    is_new = isnull("old")

    def get_name_if_changed(name: str) -> Column:
        return when(~col(name).eqNullSafe(col(f"old.{name}")), name)

    changed_columns = when(~is_new, concat_ws(",", *map(get_name_if_changed, MEASURES)))
    return (
        new_laps.join(
            old_laps.select(*LAP_KEY, struct(*MEASURES).alias("old")), LAP_KEY, "left"
        )
        .where(is_new | (col("old") != struct(*MEASURES)))
        .select(
            *LAP_KEY,
            *alias_columns(
                change=when(is_new, "inserted").otherwise("updated"),
                changed_columns=changed_columns,
                old_lap_duration="old.lap_duration",
                new_lap_duration="lap_duration",
            ),
        )
    )


@job
def incremental_lap_times(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[datetime] = (START_OF_2025, START_OF_2026),
) -> DataFrame:
    """Update the lap table, rebuilding only sessions with new or late-arriving rows.

    Loads are applied in one batch per cutoff, followed by a final batch for all later loads.
    Batches completed by a previous run are skipped.
    """
    laps_table = get_incremental_laps_table(Warehouse(spark, target))
    return laps_table.catch_up(Timing.of(spark, source).raw, cutoffs)


@job
def incremental_season_stats(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoffs: Sequence[datetime] = (START_OF_2026,),
) -> DataFrame:
    """Update the season statistics without reading the laps of unchanged sessions.

    Per-car totals are updated like the laps in `incremental_lap_times`. Seasons are re-aggregated
    from those totals, so correcting a session's year or type reassigns its laps accordingly.
    """
    timing = Timing(Timing.of(spark, source).raw)
    warehouse = Warehouse(spark, target)
    totals_per_car = get_incremental_car_totals_table(warehouse).catch_up(
        timing.raw, cutoffs
    )
    stats = season_stats(timing.drivers, totals_per_car, timing.sessions)
    return warehouse.replace("incremental.driver_season_stats", stats)


@job
def lap_times_change_feed(
    spark: SparkSession, source: Source, since: datetime = START_OF_2026
) -> DataFrame:
    """Return a change feed of the laps inserted or updated by loads at or after `since`."""
    raw = Timing.of(spark, source).raw
    changed_raw = raw.of_sessions(get_updated_sessions(raw, since))
    old_timing = Timing(changed_raw.where(col("loaded_at") < since))
    return get_lap_changes(
        old_timing.laps(*MEASURES), Timing(changed_raw).laps(*MEASURES)
    )


def _summarise_loads_per_session(raw: RawTables) -> DataFrame:
    input_df = union_all(
        raw[name].select(*SESSION_KEY, "loaded_at", lit(name).alias("table_name"))
        for name in LAP_INPUTS
    )
    grouped = input_df.dropna(subset=SESSION_KEY).groupBy(*SESSION_KEY, "table_name")
    return grouped.agg(
        *alias_columns(row_count=count("*"), last_loaded_at=F.max("loaded_at"))
    )
