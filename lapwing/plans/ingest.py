"""Load responses from the landing zone into the bronze tables. Each load is a full refresh."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    every,
    isnotnull,
    lit,
    max_by,
    when,
    xxhash64,
)

from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.operators.frames import create_literal_df, union_all
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.bronze import BronzeTable, read_bronze_tables
from lapwing.sources.landing import (
    NOT_FOUND,
    OK,
    REQUEST_KEY,
    get_latest_successful_responses,
    read_landing,
    get_malformed_responses,
)
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import (
    SESSION_RANGE_TABLES,
    RAW_TABLES,
    RECORD_FIELDS,
    to_ddl,
)
from lapwing.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_ORDER = [["sessions"], SESSION_RANGE_TABLES, ["drivers"]]

# Tracks the landing fingerprint and commit count of each bronze table's last completed load.
_LEDGER_SCHEMA = {"endpoint": "string", "fingerprint": "bigint", "commits": "bigint"}


def load_endpoints(
    warehouse: Warehouse, landing: DataFrame, endpoints: Sequence[str]
) -> RawTables:
    """Overwrite the endpoints' bronze tables and quarantine malformed response bodies."""

    def load_endpoint(endpoint: str) -> None:
        BronzeTable(warehouse, endpoint).replace(
            get_latest_successful_responses(landing, [endpoint])
        )

    run_concurrently(
        warehouse.spark, *(partial(load_endpoint, endpoint) for endpoint in endpoints)
    )
    return read_bronze_tables(warehouse)


def load_all_endpoints(warehouse: Warehouse, landing: DataFrame) -> RawTables:
    """Load sessions, lap data and drivers in turn, skipping what an earlier start has finished."""
    ledger = warehouse.growing_table(
        "monitoring.bronze_loads", _LEDGER_SCHEMA, ["endpoint"]
    )
    completed_loads = (
        [row.asDict() for row in ledger.read().collect()] if ledger.exists() else []
    )
    fingerprints = _compute_fingerprints(landing)

    def build_ledger_entry(endpoint: str) -> dict:
        commits = BronzeTable(warehouse, endpoint).table.next_number()
        return dict(
            zip(_LEDGER_SCHEMA, (endpoint, fingerprints.get(endpoint), commits))
        )

    for endpoints in LOAD_ORDER:
        if pending := [
            endpoint
            for endpoint in endpoints
            if build_ledger_entry(endpoint) not in completed_loads
        ]:
            load_endpoints(warehouse, landing, pending)
            ledger.commit(
                create_literal_df(
                    warehouse.spark,
                    map(build_ledger_entry, pending),
                    to_ddl(_LEDGER_SCHEMA),
                )
            )
            logger.info("loaded %s", ", ".join(pending))
    return read_bronze_tables(warehouse)


def get_request_outcomes(landing: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Return each request's key range and `outcome`: loaded, not_found or failed.

    Only session-range requests can be not_found; a missing list counts as a failure.
    """
    requests = (
        landing.where(col("endpoint").isin(RAW_TABLES))
        .groupBy(*REQUEST_KEY)
        .agg(
            *alias_columns(
                min_key=F.min("min_key"),
                max_key=F.max("max_key"),
                last_status=max_by("status", "response_id"),
                response_id=F.max(when(col("status") == OK, col("response_id"))),
                saw_not_found=F.max(col("status") == NOT_FOUND),
            )
        )
    )
    outcome = (
        when(col("unreadable"), "failed")
        .when(isnotnull("response_id"), "loaded")
        .when(
            col("saw_not_found") & col("endpoint").isin(SESSION_RANGE_TABLES),
            "not_found",
        )
        .otherwise("failed")
    )
    # Join on the request key because requests that never succeeded have no response id.
    unreadable_flags = unreadable.select(*REQUEST_KEY, lit(True).alias("unreadable"))
    return requests.join(unreadable_flags, REQUEST_KEY, "left").select(
        *REQUEST_KEY, "min_key", "max_key", "last_status", outcome.alias("outcome")
    )


def report_requests(
    warehouse: Warehouse,
    landing: DataFrame,
    unreadable: Iterable[DataFrame] | None = None,
) -> DataFrame:
    """List the failed requests in ``monitoring.failed_requests``, and return all outcomes.

    The `unreadable` responses are by default those that the loads have set aside.
    """
    unreadable = unreadable or (
        BronzeTable(warehouse, name).quarantine.read() for name in RAW_TABLES
    )
    outcomes = get_request_outcomes(landing, union_all(unreadable))
    failed_requests = warehouse.replace(
        "monitoring.failed_requests", outcomes.where("outcome = 'failed'")
    )
    if failed_count := failed_requests.count():
        logger.warning(
            "%d requests failed; see monitoring.failed_requests", failed_count
        )
    return outcomes


@job
def ingest_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the landed session lists into ``bronze.sessions``."""
    bronze_tables = load_endpoints(
        Warehouse(spark, target), read_landing(spark, source), ["sessions"]
    )
    return bronze_tables["sessions"].select(*RECORD_FIELDS["sessions"])


@job
def ingest_drivers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the landed driver lists into ``bronze.drivers``."""
    bronze_tables = load_endpoints(
        Warehouse(spark, target), read_landing(spark, source), ["drivers"]
    )
    return bronze_tables["drivers"].select(*RECORD_FIELDS["drivers"])


@job
def ingest_lap_data(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the landed laps, pit stops, stints and race-control events into four bronze tables.

    Returns the union of the four tables.
    """
    bronze_tables = load_endpoints(
        Warehouse(spark, target), read_landing(spark, source), SESSION_RANGE_TABLES
    )
    return union_all(
        bronze_tables[name].select(lit(name).alias("table_name"), *RECORD_FIELDS[name])
        for name in SESSION_RANGE_TABLES
    )


@job
def ingest_all_restartable(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all six bronze tables and return request and row counts for each.

    Failed requests are recorded without stopping the run. After an interruption, the next run
    resumes with the pending loads.
    """
    warehouse = Warehouse(spark, target)
    landing = read_landing(spark, source)
    bronze_tables = load_all_endpoints(warehouse, landing)
    requests = report_requests(warehouse, landing).select("endpoint", "outcome")
    row_counts = (
        bronze_tables[name].agg(
            *alias_columns(endpoint=lit(name), row_count=count("*"))
        )
        for name in RAW_TABLES
    )
    outcome_counts = {
        f"{outcome}_requests": count_if(col("outcome") == outcome)
        for outcome in ("loaded", "not_found", "failed")
    }
    return (
        union_all([requests, *row_counts])
        .groupBy(col("endpoint").alias("table_name"))
        .agg(
            *alias_columns(
                requests=count("outcome"),
                **outcome_counts,
                row_count=coalesce_zero(F.sum("row_count")),
            )
        )
    )


@job
def refetch_plan(spark: SparkSession, source: str) -> DataFrame:
    """List the key ranges that must be refetched because every request for them failed.

    A range is complete once any of its requests is loaded or not_found. Full-list requests have
    no key range and are excluded.
    """
    landing = read_landing(spark, source)
    unreadable = get_malformed_responses(
        get_latest_successful_responses(landing, RAW_TABLES)
    )
    return (
        get_request_outcomes(landing, unreadable)
        .dropna(subset=["min_key", "max_key"])
        .groupBy("endpoint", "min_key", "max_key")
        .agg(
            *alias_columns(
                failed_requests=count("*"),
                last_request_id=F.max("request_id"),
                all_failed=every(col("outcome") == "failed"),
            )
        )
        .where("all_failed")
        .drop("all_failed")
    )


def _compute_fingerprints(landing: DataFrame) -> dict[str, int]:
    """Compute a hash per endpoint that changes when a response lands or the schemas change."""
    response_hash = xxhash64(
        lit(str(RECORD_FIELDS)), "response_id", "request_id", "received_at"
    )
    known_responses = landing.where(col("endpoint").isin(RAW_TABLES))
    return dict(
        known_responses.groupBy("endpoint").agg(bit_xor(response_hash)).collect()
    )
