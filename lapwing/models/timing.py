"""The interface that reports use to access the models of a dataset."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapwing.domain import CAR, FLAG_COLUMNS, LAP_KEY, SESSION_KEY
from lapwing.functions.durations import MAX_SECONDS, raw_to_millis, seconds
from lapwing.models.drivers import get_season_drivers
from lapwing.models.laps import MEASURES, build_lap_facts, with_session_by_car
from lapwing.models.seasons import SUMMARY_INPUT_COLUMNS, car_totals, season_stats
from lapwing.models.sessions import clean_sessions, with_session
from lapwing.operators.ordered import Ordered
from lapwing.operators.skew import (
    GroupSizes,
    can_broadcast,
    estimate_group_sizes,
    is_small,
)
from lapwing.settings import SKEW_THRESHOLD_ROWS
from lapwing.sources.bronze import BronzeTable, read_bronze_tables
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import RAW_TABLES
from lapwing.sources.scratch import materialize
from lapwing.sources.warehouse import Warehouse, gold_table


@dataclass(frozen=True, eq=False)
class Timing:
    """Session, driver, lap and season models, derived lazily from `raw`.

    If `built` is a warehouse already built from `raw`, its gold tables are read instead. `scope`
    is an optional predicate that restricts the data to matching sessions and their laps.
    """

    raw: RawTables
    built: Warehouse | None = None
    scope: Column | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, source: "Source", built: str | None = None
    ) -> "Timing":
        """Resolve a job's source, either a directory of raw tables or an existing `Timing`."""
        if isinstance(source, cls):
            return source
        return cls(
            RawTables.read(spark, source), Warehouse(spark, built) if built else None
        )

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> "Timing":
        """Create an instance from raw DataFrames keyed by table name, such as catalog tables."""
        return cls(RawTables(tables.__getitem__))

    @classmethod
    def from_loads(cls, warehouse: Warehouse) -> "Timing":
        """Create an instance from the bronze tables in `warehouse`, and its gold tables if any."""
        if not any(BronzeTable(warehouse, name).table.exists() for name in RAW_TABLES):
            raise FileNotFoundError(f"nothing has been loaded into {warehouse.root}")
        is_built = warehouse.table(gold_table("driver_season_stats")).exists()
        return cls(read_bronze_tables(warehouse), warehouse if is_built else None)

    def only(self, session_type: str) -> "Timing":
        """Filter to one session type. Other sessions' laps are dropped before any processing."""
        return replace(self, scope=col("session_type") == session_type)

    def races(self) -> "Timing":
        return self.only("Race")

    @cached_property
    def sessions(self) -> DataFrame:
        scope = lit(True) if self.scope is None else self.scope
        if self.built:
            return self.built.read(gold_table("sessions")).where(scope)
        sessions = clean_sessions(self.raw["sessions"]).where(scope)
        # Materialize large inputs: a report joins sessions several times for different columns.
        return sessions if is_small(self.raw["sessions"]) else materialize(sessions)

    @cached_property
    def drivers(self) -> DataFrame:
        return get_season_drivers(self.raw["drivers"], self.sessions)

    @cached_property
    def lap_order(self) -> Ordered:
        """The lap window, partitioned by car and ordered by lap number."""
        # After deduplication, a car can only be skewed if it has high lap numbers. Parquet
        # statistics usually rule those out, so this check scans very little data.
        exceeds_threshold = col("lap_number") > SKEW_THRESHOLD_ROWS.get(
            self.raw["laps"].sparkSession
        )
        return Ordered(
            CAR, ["lap_number"], self.raw.where(exceeds_threshold).crowded(CAR, "laps")
        )

    @cached_property
    def lap_time_sizes(self) -> GroupSizes:
        """The skewed `lap_duration` values and the estimated number of timed laps."""
        if self.built:
            laps = self.built.read(gold_table("lap_times"))
        else:
            # Rows that are never published may have durations too large to convert.
            laps = self.raw["laps"].where(F.abs("lap_duration") <= MAX_SECONDS)
            laps = laps.withColumn(
                "lap_duration", seconds(raw_to_millis("lap_duration"))
            )
        return estimate_group_sizes(["lap_duration"], laps)

    def laps(self, *columns: str) -> DataFrame:
        """Return one row per lap with its key and `columns`; see `build_lap_facts`."""
        is_unscoped = self.scope is None
        if self.built and set(columns) <= set(MEASURES):
            laps = self.built.read(gold_table("lap_times")).select(*LAP_KEY, *columns)
            return laps if is_unscoped else self.with_session(laps, how="left_semi")
        needs_sessions = not is_unscoped or any(
            flag in columns for flag in FLAG_COLUMNS
        )
        sessions = self.sessions if needs_sessions else None
        return build_lap_facts(self.raw, sessions, columns, keep_orphans=is_unscoped)

    def laps_with_session(
        self, columns: Sequence[str], details: Sequence[str]
    ) -> DataFrame:
        """Join `laps` to sessions like `with_session`, but keep partition sizes bounded.

        If sessions are too large to broadcast, a regular join leaves the laps in a fixed number of
        partitions, which is too few for a downstream step that buffers its rows in memory.
        """
        sessions = self.sessions
        if can_broadcast(sessions.select(*SESSION_KEY, *details)):
            return self.with_session(self.laps(*columns), *details)
        if self.built and set(columns) <= set(MEASURES):
            laps = self.built.read(gold_table("lap_times")).select(*LAP_KEY, *columns)
            join_sessions = partial(
                with_session_by_car, keys=laps, sessions=sessions, details=details
            )
            return Ordered.sized_for(CAR, ["lap_number"], laps).apply(
                laps, join_sessions
            )
        return build_lap_facts(
            self.raw,
            sessions,
            columns,
            keep_orphans=self.scope is None,
            session_details=details,
        )

    def season_stats(self, *lap_columns: str) -> DataFrame:
        """Return the season summary, with at least the metrics derived from `lap_columns`."""
        if self.built and self.scope is None:
            return self.built.read(gold_table("driver_season_stats"))
        laps = self.laps(*(lap_columns or SUMMARY_INPUT_COLUMNS))
        return season_stats(self.drivers, car_totals(laps), self.sessions)

    def with_session(
        self, df: DataFrame, *details: str, how: str = "inner"
    ) -> DataFrame:
        """Join the session columns in `details`. This may shuffle, so run per-car steps first."""
        return with_session(df, self.sessions, *details, how=how)


Source = str | Timing
