"""Upsert newly landed laps into the existing table without reloading the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from lapwing.domain import CAR, LAP_KEY, SESSION_KEY
from lapwing.functions.columns import all_not_null
from lapwing.operators.frames import get_top_row_per_key
from lapwing.operators.ordered import Ordered
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.landing import (
    get_latest_successful_responses,
    parse_responses,
    read_landing,
)
from lapwing.sources.raw import read_table
from lapwing.sources.schemas import RECORD_FIELDS
from lapwing.sources.scratch import materialize
from lapwing.sources.tables import GrowingTable
from lapwing.sources.warehouse import Warehouse

_VALUE_COLUMNS = [name for name in RECORD_FIELDS["laps"] if name not in LAP_KEY]


def get_latest_laps(laps: DataFrame) -> DataFrame:
    """Return the latest row per lap key with its raw values, dropping rows with a null key column.

    Most laps have no duplicates, so rows are sorted only after the shuffle, in bounded-size tasks.
    """
    keyed_laps = laps.where(all_not_null(LAP_KEY)).select(
        *LAP_KEY, "row_id", *_VALUE_COLUMNS
    )
    return Ordered.sized_for(CAR, ["lap_number"], keyed_laps).apply(
        keyed_laps,
        lambda df, _: get_top_row_per_key(df, LAP_KEY, ["row_id"], _VALUE_COLUMNS),
    )


def upsert_laps(table: GrowingTable, incoming_laps: DataFrame) -> None:
    """Upsert `incoming_laps`, which must have one row per key. Other laps are not rewritten."""
    existing_laps = table.lookup(incoming_laps, SESSION_KEY).select(
        *LAP_KEY, struct(*_VALUE_COLUMNS).alias("stored")
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == struct(*_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    table.commit(
        incoming_laps.join(existing_laps, LAP_KEY, "left").withColumn("action", action)
    )


@job
def upsert_landed_laps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the landed laps into ``bronze.merged_laps`` by key, and return the whole table.

    A new table starts from the raw laps. `action` says what the last merge that brought a lap did
    with it: inserted, updated or unchanged; a lap that no merge has brought is kept.
    """
    schema = {**RECORD_FIELDS["laps"], "action": "string"}
    table = Warehouse(spark, target).growing_table(
        "bronze.merged_laps", schema, LAP_KEY
    )

    def initialise_table() -> None:
        if not table.exists():
            raw_laps = read_table(spark, source, "laps")
            table.commit(get_latest_laps(raw_laps).withColumn("action", lit("kept")))

    def read_incoming_laps() -> DataFrame:
        records = parse_responses(
            get_latest_successful_responses(read_landing(spark, source), ["laps"]),
            "laps",
        )
        records_with_id = records.withColumn(
            "row_id", struct("response_id", "position")
        )
        parsed_laps = materialize(
            records_with_id.select(*LAP_KEY, "row_id", *_VALUE_COLUMNS)
        )
        return materialize(get_latest_laps(parsed_laps))

    _, incoming_laps = run_concurrently(spark, initialise_table, read_incoming_laps)
    upsert_laps(table, incoming_laps)
    return table.read()
