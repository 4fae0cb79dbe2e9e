"""Backfill refetched key ranges into the stored history and report the changes to consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from lapwing.domain import LAP_KEY, SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.models.laps import MEASURES
from lapwing.operators.frames import get_top_row_per_key, union_all
from lapwing.operators.intervals import get_max_covering_value
from lapwing.operators.sieve import join_with_bloom_filter
from lapwing.operators.skew import join_lookup
from lapwing.plans.build import Build, PreviousLapBuild
from lapwing.plans.export import get_export_target, export_tables
from lapwing.plans.ingest import report_requests
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.bronze import (
    LINEAGE_COLUMNS,
    BronzeTable,
    load_history,
    read_bronze_tables,
)
from lapwing.sources.landing import (
    NOT_FOUND,
    OK,
    get_latest_successful_responses,
    parse_responses,
    read_landing,
)
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import SESSION_RANGE_TABLES, RAW_TABLES
from lapwing.sources.scratch import materialize
from lapwing.sources.warehouse import Warehouse


def replace_refetched(bronze: BronzeTable, landing: DataFrame) -> DataFrame:
    """Overwrite each refetched session with the records, if any, of its latest covering response.

    A range response covers all sessions in its key range, even on a 404. A list response covers
    only the sessions it contains. Failed requests change nothing. Returns the unparseable responses.
    """
    endpoint = bronze.endpoint
    parsed_df = materialize(
        parse_responses(get_latest_successful_responses(landing, [endpoint]), endpoint)
    )
    unparseable_df = parsed_df.where("unreadable IS NOT NULL").select("unreadable.*")
    records = parsed_df.dropna(subset=SESSION_KEY)
    existing_lineage = materialize(
        bronze.table.read().select(*LINEAGE_COLUMNS).distinct()
    )
    if endpoint in SESSION_RANGE_TABLES:
        ranges = _get_resolved_ranges(
            landing.where(col("endpoint") == endpoint), unparseable_df
        )
        session_keys = union_all(
            df.select(*SESSION_KEY) for df in (existing_lineage, records)
        ).distinct()
        latest_responses = get_max_covering_value(session_keys, ranges)
    else:
        latest_responses = records.groupBy(*SESSION_KEY).agg(
            F.max("response_id").alias("response_id")
        )
    latest_responses = materialize(latest_responses)
    bronze.table.commit(
        join_lookup(
            records, latest_responses, [*SESSION_KEY, "response_id"], "left_semi"
        ),
        cleared=join_lookup(
            existing_lineage, latest_responses, SESSION_KEY, "left_semi"
        ),
    )
    return unparseable_df


def compare_laps(
    old_df: DataFrame, new_df: DataFrame, changed_sessions: DataFrame | None = None
) -> DataFrame:
    """Diff two lap tables, returning every lap with its latest values and `change` type.

    If the tables can differ only in the materialized `changed_sessions`, other laps skip the shuffle.
    """
    if changed_sessions is not None:
        affected_dfs = (
            join_with_bloom_filter(laps, changed_sessions, SESSION_KEY, "left_semi")
            for laps in (old_df, new_df)
        )
        unchanged_df = join_with_bloom_filter(
            new_df, changed_sessions, SESSION_KEY, "left_anti"
        ).select(*LAP_KEY, *MEASURES)
        return compare_laps(*affected_dfs).unionByName(
            unchanged_df.withColumn("change", lit("unchanged"))
        )
    values = struct(*MEASURES)
    joined_df = old_df.select(*LAP_KEY, values.alias("old")).join(
        new_df.select(*LAP_KEY, values.alias("new")), LAP_KEY, "full"
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    joined_df = joined_df.select(
        *LAP_KEY, *alias_columns(lap=coalesce("new", "old"), change=change_type)
    )
    return joined_df.select(*LAP_KEY, "lap.*", "change")


@job
def backfill_to_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Backfill refetched key ranges, re-export the tables, and report how each lap changed.

    A new warehouse is first bootstrapped by loading, building and exporting the source's raw
    tables. That export's laps are saved as ``backfill.lap_times_before``, the baseline for later runs.
    """
    warehouse = Warehouse(spark, target)

    def build_and_export(previous_build: PreviousLapBuild | None = None) -> DataFrame:
        gold = Build(
            warehouse, read_bronze_tables(warehouse), keep_silver=False
        ).everything(previous_build)
        return export_tables(get_export_target(warehouse, export), gold)["lap_times"]

    baseline, start_versions = warehouse.table("backfill.lap_times_before"), {}
    if not baseline.exists():
        load_history(warehouse, RawTables.read(spark, source))
        start_versions = {
            name: BronzeTable(warehouse, name).table.next_number()
            for name in RAW_TABLES
        }
        baseline.replace(build_and_export())
    responses = read_landing(spark, landing or source)
    steps = (
        partial(replace_refetched, BronzeTable(warehouse, name), responses)
        for name in RAW_TABLES
    )
    report_requests(warehouse, responses, run_concurrently(spark, *steps))
    if not start_versions:
        # Rebuild and diff in full: any load may have written to bronze since the baseline was saved.
        return compare_laps(baseline.read(), build_and_export())
    changed_keys = (
        BronzeTable(warehouse, name).table.changes_from(version)
        for name, version in start_versions.items()
    )
    changed_sessions = materialize(
        union_all(changed_keys).select(*SESSION_KEY).dropna().distinct()
    )
    previous_build = PreviousLapBuild(baseline.read(), changed_sessions)
    return compare_laps(
        previous_build.laps, build_and_export(previous_build), changed_sessions
    )


def _get_resolved_ranges(responses: DataFrame, unparseable_df: DataFrame) -> DataFrame:
    """Return the key range of each request's latest success, falling back to its latest 404.

    Requests whose latest successful response is unparseable are excluded.
    """
    resolved_df = responses.where(col("status").isin(OK, NOT_FOUND))
    order_by = [col("status") == OK, "response_id"]
    columns = ["min_key", "max_key", "response_id"]
    ranges = get_top_row_per_key(resolved_df, ["request_id"], order_by, columns)
    return ranges.join(unparseable_df, "request_id", "left_anti").select(*columns)
