"""Streaming ingestion and validation of laps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from lapwing.domain import LAP_KEY, SESSION_KEY
from lapwing.functions.clock import utc_date
from lapwing.functions.columns import all_not_null, sum_columns
from lapwing.models.sessions import with_session
from lapwing.operators.frames import union_all
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.bronze import BronzeTable
from lapwing.sources.landing import LANDING_TABLE, OK, get_latest_successful_responses
from lapwing.sources.raw import read_table, stream_table
from lapwing.sources.schemas import RECORD_FIELDS, SOURCE_SCHEMAS
from lapwing.sources.scratch import materialize
from lapwing.sources.tables import MicroBatch, build_pushdown_filter
from lapwing.sources.warehouse import Warehouse
from lapwing.streaming.runner import run_stream

ACCEPTED = "accepted"

_COUNT_KEY = ["load_date", "outcome"]
_COUNT_SCHEMA = {"load_date": "date", "outcome": "string", "row_count": "bigint"}


@job
def stream_ingest_laps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load lap responses from the landing table into ``bronze.laps``.

    A request's latest successful response replaces all its earlier records, regardless of arrival
    order. If the body is malformed, the response is quarantined and the request has no records.
    """
    warehouse = Warehouse(spark, target)
    bronze_laps = BronzeTable(warehouse, "laps")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        bronze_laps.add(get_latest_successful_responses(batch_df, ["laps"]), batch)

    responses = stream_table(spark, source, LANDING_TABLE).where(
        f"endpoint = 'laps' AND status = {OK}"
    )
    run_stream(warehouse, "ingest_laps", responses, process_batch, every)
    ingested_df = bronze_laps.records().where("response_id IS NOT NULL")
    return ingested_df.select("response_id", "position", *RECORD_FIELDS["laps"])


def validate_lap_rows(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add an `outcome` column to raw laps: the first failed validation rule, or ``accepted``."""
    known_sessions = (
        sessions.select(*SESSION_KEY).distinct().withColumn("known", lit(True))
    )
    outcome = (
        when(~all_not_null(LAP_KEY), "null_key")
        .when(col("lap_number") < 1, "bad_lap_number")
        .when(isnull("known"), "orphan")
        .when(col("lap_duration") <= 0, "bad_lap_duration")
        .otherwise(ACCEPTED)
    )
    return with_session(laps, known_sessions, "known", how="left").select(
        *laps.columns, outcome.alias("outcome")
    )


@job
def stream_lap_validation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Accept or quarantine each incoming lap row exactly once, and count outcomes per day."""
    warehouse = Warehouse(spark, target)
    schema = SOURCE_SCHEMAS["laps"]
    accepted = warehouse.growing_table("live.accepted_laps", schema)
    quarantined = warehouse.growing_table(
        "quarantine.streamed_laps", {**schema, "outcome": "string"}
    )
    counts = warehouse.growing_table(
        "live.validation_counts", _COUNT_SCHEMA, _COUNT_KEY
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_df = batch_df.distinct()
        for table in (accepted, quarantined):
            new_df = new_df.join(
                table.lookup(batch_df, ["row_id"], before=batch), "row_id", "left_anti"
            )
        sessions = read_table(spark, source, "sessions").where(
            build_pushdown_filter(batch_df, "session_key")
        )
        validated_df = materialize(validate_lap_rows(new_df, sessions))
        is_accepted = col("outcome") == ACCEPTED
        run_concurrently(
            spark,
            lambda: accepted.commit(validated_df.where(is_accepted), batch),
            lambda: quarantined.commit(validated_df.where(~is_accepted), batch),
        )
        increments = validated_df.select(
            utc_date("loaded_at").alias("load_date"),
            "outcome",
            lit(1).alias("row_count"),
        )
        grouped_counts = union_all([counts.read(before=batch), increments]).groupBy(
            *_COUNT_KEY
        )
        counts.commit(grouped_counts.agg(*sum_columns("row_count")), batch)

    run_stream(
        warehouse,
        "lap_validation",
        stream_table(spark, source, "laps"),
        process_batch,
        every,
    )
    return counts.read()
