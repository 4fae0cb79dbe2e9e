"""Load historical and streamed responses into bronze, and update gold after each micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapwing.domain import CAR, SESSION_KEY
from lapwing.models.drivers import get_season_drivers
from lapwing.models.laps import build_lap_facts
from lapwing.models.seasons import get_car_totals_schema, car_totals, season_stats
from lapwing.models.sessions import clean_sessions
from lapwing.models.timing import Timing
from lapwing.operators.frames import create_literal_df, union_all
from lapwing.operators.skew import join_lookup
from lapwing.plans.build import Build
from lapwing.plans.publish import publish_validated
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.bronze import BronzeTable, load_history, read_bronze_tables
from lapwing.sources.landing import LANDING_TABLE, OK, get_latest_successful_responses
from lapwing.sources.raw import RawTables, stream_table
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, RAW_TABLES, to_ddl
from lapwing.sources.scratch import materialize
from lapwing.sources.tables import MicroBatch, GrowingTable
from lapwing.sources.warehouse import Warehouse, gold_table
from lapwing.streaming.runner import run_stream

_DRIVER_KEY = ["driver_number"]


class IncrementalGoldUpdater:
    """Keeps the gold tables equal to a full rebuild from bronze, however bronze was loaded.

    A state table, written last, records the commit offset processed for each bronze table. Newer
    commits determine which sessions to rebuild and, in turn, which drivers' season statistics to
    recompute. Every step is idempotent, so an interrupted update can be rerun without data loss.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.ledger = warehouse.table("state.gold_follows")
        self.sessions = self._gold("sessions", SESSION_KEY)
        self.laps = self._gold("lap_times", SESSION_KEY)
        self.seasons = self._gold("driver_season_stats", _DRIVER_KEY)
        car_totals_schema = get_car_totals_schema(warehouse.spark)
        self.cars = warehouse.growing_table(
            "state.car_totals", car_totals_schema, SESSION_KEY
        )

    def catch_up(self) -> None:
        bronze = {name: BronzeTable(self.warehouse, name).table for name in RAW_TABLES}
        latest_offsets = {name: table.next_number() for name, table in bronze.items()}
        applied_offsets = (
            self.ledger.read().first().asDict() if self.ledger.exists() else {}
        )
        if applied_offsets == latest_offsets:
            return
        changes = [
            bronze[name].changes_from(offset)
            for name, offset in applied_offsets.items()
        ]
        if changes and all(keys_df is not None for keys_df in changes):
            self._rework(
                materialize(union_all(changes).select(*SESSION_KEY).dropna().distinct())
            )
        else:
            self._rebuild()
        schema = to_ddl(dict.fromkeys(latest_offsets, "bigint"))
        self.ledger.replace(
            create_literal_df(self.warehouse.spark, [latest_offsets], schema)
        )

    def _rebuild(self) -> None:
        bronze = read_bronze_tables(self.warehouse)
        gold = Build(self.warehouse, bronze, keep_silver=False).everything()
        self.cars.replace(
            _aggregate_all_car_totals(gold["lap_times"], bronze["drivers"])
        )

    def _rework(self, changed_keys: DataFrame) -> None:
        raw = read_bronze_tables(self.warehouse, changed_keys)
        sessions = self.sessions.commit(
            clean_sessions(raw["sessions"]), cleared=changed_keys
        )
        laps = self.laps.commit(build_lap_facts(raw, sessions), cleared=changed_keys)
        cars = self.cars.commit(
            _aggregate_all_car_totals(
                laps, raw["drivers"], self.cars.lookup(changed_keys, SESSION_KEY)
            )
        )

        drivers = cars.select(*_DRIVER_KEY).distinct()
        driver_history = materialize(self.cars.lookup(drivers, _DRIVER_KEY))
        sessions = materialize(self.sessions.lookup(driver_history, SESSION_KEY))
        entries = read_bronze_tables(self.warehouse, sessions)["drivers"]
        seasons = get_season_drivers(
            join_lookup(entries, drivers, _DRIVER_KEY, "left_semi"), sessions
        )
        self.seasons.commit(
            season_stats(seasons, driver_history, sessions), cleared=drivers
        )

    def _gold(self, name: str, key_cols: list[str]) -> GrowingTable:
        return self.warehouse.growing_table(
            gold_table(name), PUBLISHED_SCHEMAS[name], key_cols
        )


@job
def stream_landing_to_published(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Backfill bronze, stream all endpoints into it, and incrementally update and publish gold.

    Once all landing data is processed, validate gold as `validated_publish` does and return the
    season statistics that pass.
    """
    warehouse = Warehouse(spark, target)
    gold_updater = IncrementalGoldUpdater(warehouse)
    load_history(warehouse, RawTables.read(spark, source))

    def process_batch(responses: DataFrame, batch: MicroBatch) -> None:
        def ingest(endpoint: str) -> None:
            BronzeTable(warehouse, endpoint).add(
                get_latest_successful_responses(responses, [endpoint]), batch
            )

        endpoints = responses.select("endpoint").distinct().collect()
        run_concurrently(
            spark, *(partial(ingest, endpoint) for (endpoint,) in endpoints)
        )
        gold_updater.catch_up()

    should_ingest = col("endpoint").isin(RAW_TABLES) & (col("status") == OK)
    responses = stream_table(spark, landing or source, LANDING_TABLE).where(
        should_ingest
    )
    run_stream(warehouse, "landing", responses, process_batch, every)
    gold_updater.catch_up()
    validation_results = publish_validated(warehouse, Timing.from_loads(warehouse))
    return validation_results["driver_season_stats"].published


def _aggregate_all_car_totals(laps: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the `car_totals` of `laps`, plus null totals for cars found only in `other_dfs`.

    Car keys are never dropped, so a session always maps to every driver it has ever contributed to.
    """
    totals = car_totals(laps)
    by_car = union_all(
        [totals, *(df.select(*CAR).dropna() for df in other_dfs)]
    ).groupBy(*CAR)
    return by_car.agg(
        *(F.max(name).alias(name) for name in totals.columns if name not in CAR)
    )
