"""Build the silver and gold layers. Each model reads the stored output of its upstream models."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lapwing.domain import SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.models.drivers import get_season_drivers
from lapwing.models.laps import build_lap_facts
from lapwing.models.seasons import car_totals, season_stats
from lapwing.models.sessions import clean_sessions
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.sieve import join_with_bloom_filter
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, RAW_TABLES
from lapwing.sources.tables import table_path
from lapwing.sources.warehouse import Warehouse, gold_table

LAYERS = ["bronze", "silver", "gold"]
SILVER_TABLES = {
    name: f"silver.silver_{name}" for name in ("sessions", "drivers", "lap_times")
}


class PreviousLapBuild(NamedTuple):
    """The laps from a previous build and the stored keys of all sessions changed since then."""

    laps: DataFrame
    changed: DataFrame


class Build:
    """Builds the silver and gold models from `raw` and writes them to `warehouse`.

    The silver sessions and laps contain the same rows as their gold tables. Jobs that only need
    the gold layer can pass ``keep_silver=False`` to avoid writing them twice.
    """

    def __init__(self, warehouse: Warehouse, raw: RawTables, keep_silver: bool = True):
        self.warehouse = warehouse
        self.raw = raw
        self.keep_silver = keep_silver

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        target: str | None,
        keep_silver: bool = True,
    ) -> "Build":
        return cls(Warehouse(spark, target), Timing.of(spark, source).raw, keep_silver)

    def sessions(self) -> DataFrame:
        sessions = self._silver("sessions", clean_sessions(self.raw["sessions"]))
        return self._gold("sessions", sessions)

    def drivers(self, sessions: DataFrame) -> DataFrame:
        return self._silver(
            "drivers", get_season_drivers(self.raw["drivers"], sessions)
        )

    def lap_times(
        self, sessions: DataFrame, previous: PreviousLapBuild | None = None
    ) -> DataFrame:
        """Build and write the lap table, reusing unchanged sessions from `previous` if given.

        Reuse is safe because a session's laps depend only on that session's rows.
        """
        if previous is None:
            laps = build_lap_facts(self.raw, sessions)
        else:
            changed_raw = RawTables(
                lambda name: join_with_bloom_filter(
                    self.raw[name], previous.changed, SESSION_KEY, "left_semi"
                )
            )
            unchanged_laps = join_with_bloom_filter(
                previous.laps, previous.changed, SESSION_KEY, "left_anti"
            )
            laps = unchanged_laps.unionByName(build_lap_facts(changed_raw, sessions))
        return self._gold("lap_times", self._silver("lap_times", laps))

    def everything(
        self, previous: PreviousLapBuild | None = None
    ) -> dict[str, DataFrame]:
        """Build all models and return the gold tables keyed by published name."""
        sessions = self.sessions()
        drivers, laps = run_concurrently(
            self.warehouse.spark,
            lambda: self.drivers(sessions),
            lambda: self.lap_times(sessions, previous),
        )
        stats = self._gold(
            "driver_season_stats", season_stats(drivers, car_totals(laps), sessions)
        )
        return {"sessions": sessions, "lap_times": laps, "driver_season_stats": stats}

    def _silver(self, name: str, df: DataFrame) -> DataFrame:
        return (
            self.warehouse.replace(SILVER_TABLES[name], df) if self.keep_silver else df
        )

    def _gold(self, name: str, df: DataFrame) -> DataFrame:
        return self.warehouse.replace(
            gold_table(name), df.select(*PUBLISHED_SCHEMAS[name])
        )


def get_or_build_gold_tables(
    timing: Timing, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Read the gold tables with their stored schemas, keyed by published name.

    If `timing` has not been built yet, the tables are first built in `warehouse`.
    """
    if not timing.built:
        Build(warehouse, timing.raw, keep_silver=False).everything()
    return {
        name: (timing.built or warehouse).read(gold_table(name))
        for name in PUBLISHED_SCHEMAS
    }


@job
def gold_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish one typed, deduplicated row per session."""
    return Build.of(spark, source, target).sessions()


@job
def silver_drivers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Resolve one name and team per driver and season."""
    build = Build.of(spark, source, target)
    return build.drivers(build.sessions())


@job
def gold_lap_times(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish one row per lap, with its tyre compound, pit stop and safety-car flags."""
    build = Build.of(spark, source, target)
    return build.lap_times(build.sessions())


@job
def gold_driver_season_stats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each driver's season summary, building its upstream models first."""
    return Build.of(spark, source, target).everything()["driver_season_stats"]


@job
def build_all_layers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build all twelve models, register them in the catalog, and return their row counts.

    Afterwards ``bronze.bronze_laps``, ``gold.gold_lap_times`` and the rest can be queried in SQL.
    """
    warehouse = Warehouse(spark, target)
    views = {name: f"bronze.bronze_{name}" for name in RAW_TABLES}
    tables = [*SILVER_TABLES.values(), *map(gold_table, PUBLISHED_SCHEMAS)]
    for layer in LAYERS:
        warehouse.register_layer(layer)
    for name, view in views.items():
        warehouse.register_view(view, table_path(source, name))
    Build(warehouse, RawTables(lambda name: spark.table(views[name]))).everything()
    for name in tables:
        warehouse.register_table(name)

    def summarise_model(name: str) -> DataFrame:
        layer, model = name.split(".")
        return spark.table(name).agg(
            *alias_columns(
                model=lit(model),
                layer=lit(layer),
                materialization=lit("table" if name in tables else "view"),
                row_count=count("*"),
            )
        )

    return union_all(map(summarise_model, [*views.values(), *tables]))
