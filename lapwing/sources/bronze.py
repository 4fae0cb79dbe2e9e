"""The bronze layer: one table per endpoint, written by every load and read by every model.

Rows are keyed by session and request, so a newer response or a refetched session replaces only
its own rows. Historical rows have a `row_id` instead of a request ID.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from lapwing.domain import SESSION_KEY
from lapwing.session import run_concurrently
from lapwing.sources.landing import LANDING_TABLE, parse_responses
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import RAW_TABLES, SOURCE_SCHEMAS, to_ddl
from lapwing.sources.scratch import materialize
from lapwing.sources.tables import PRESENT_COLUMN, MicroBatch
from lapwing.sources.warehouse import Warehouse

LINEAGE_COLUMNS = [*SESSION_KEY, "request_id"]


class BronzeTable:
    """An endpoint's ``bronze.<endpoint>`` table and its quarantine for malformed responses."""

    def __init__(self, warehouse: Warehouse, endpoint: str):
        self.endpoint = endpoint
        schema = {
            "request_id": "bigint",
            "response_id": "bigint",
            "position": "int",
            **SOURCE_SCHEMAS[endpoint],
            "unreadable": f"struct<{to_ddl(SOURCE_SCHEMAS[LANDING_TABLE])}>",
        }
        self.table = warehouse.growing_table(
            f"bronze.{endpoint}", schema, LINEAGE_COLUMNS
        )
        self.quarantine = warehouse.growing_table(
            f"quarantine.unreadable_{endpoint}", SOURCE_SCHEMAS[LANDING_TABLE]
        )

    def records(self, sessions: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those for `sessions`. Historical rows sort first by `row_id`."""
        df = (
            self.table.read()
            if sessions is None
            else self.table.lookup(sessions, SESSION_KEY)
        )
        sort_key = struct("response_id", "position", "row_id")
        return df.drop("unreadable").withColumn("row_id", sort_key)

    def replace(self, responses: DataFrame) -> None:
        """Overwrite the table with the records from `responses` (one response per request)."""
        self.table.replace(self._parsed(responses))
        self.quarantine.replace(
            _get_quarantine_rows(self.table.read(with_cleared=True))
        )

    def add(self, responses: DataFrame, batch: MicroBatch) -> None:
        """Upsert records by request, skipping responses that are not newer than the stored one."""
        existing = self.table.lookup(
            responses, ["request_id"], before=batch, with_cleared=True
        )
        existing = materialize(
            existing.groupBy(*LINEAGE_COLUMNS).agg(
                F.max("response_id").alias("known_id")
            )
        )
        latest_stored_ids = existing.groupBy("request_id").agg(
            F.max("known_id").alias("known_id")
        )
        newer_responses = (
            responses.join(latest_stored_ids, "request_id", "left")
            .where("known_id IS NULL OR known_id < response_id")
            .select(*responses.columns)
        )
        superseded_keys = existing.join(newer_responses, "request_id", "left_semi")
        committed_rows = self.table.commit(
            self._parsed(newer_responses), batch, superseded_keys, with_cleared=True
        )
        self.quarantine.commit(_get_quarantine_rows(committed_rows), batch)

    def _parsed(self, responses: DataFrame) -> DataFrame:
        # A response with no records leaves a tombstone that is hidden from readers. It retains the
        # response ID so older responses are rejected, and avoids parsing a malformed body twice.
        parsed = parse_responses(responses, self.endpoint)
        return parsed.withColumn(PRESENT_COLUMN, isnotnull("position"))


def read_bronze_tables(
    warehouse: Warehouse, sessions: DataFrame | None = None
) -> RawTables:
    """Return the bronze tables as model inputs. Tables that were never loaded are empty."""
    return RawTables(
        lambda endpoint: BronzeTable(warehouse, endpoint).records(sessions)
    )


def load_history(warehouse: Warehouse, raw: RawTables) -> None:
    """Backfill historical rows into each bronze table that doesn't have any yet."""

    def backfill_endpoint(endpoint: str) -> None:
        table = BronzeTable(warehouse, endpoint).table
        if table.read(with_cleared=True).where("request_id IS NULL").isEmpty():
            table.commit(raw[endpoint])

    run_concurrently(
        warehouse.spark,
        *(partial(backfill_endpoint, endpoint) for endpoint in RAW_TABLES),
    )


def _get_quarantine_rows(df: DataFrame) -> DataFrame:
    return df.where("position IS NULL AND unreadable IS NOT NULL").select(
        "unreadable.*"
    )
