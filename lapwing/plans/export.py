"""Export the gold tables as Parquet and validate the files against their data contracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lapwing.models.laps import MEASURES
from lapwing.models.timing import Source, Timing
from lapwing.plans.build import get_or_build_gold_tables
from lapwing.quality.checks import Report, evaluate_checks, store_report
from lapwing.quality.declared import CONTRACT_CHECKS
from lapwing.quality.profile import profile_columns
from lapwing.registry import job
from lapwing.sources.schemas import PUBLISHED_SCHEMAS
from lapwing.sources.tables import ExportTarget
from lapwing.sources.warehouse import Warehouse


def get_export_target(warehouse: Warehouse, path: str | None = None) -> ExportTarget:
    """Return the export target at `path`, defaulting to the warehouse's ``exports`` folder."""
    return ExportTarget(warehouse.spark, path) if path else warehouse.release("exports")


def export_tables(
    export_target: ExportTarget, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the export with one ``<name>.parquet`` per table and read the tables back."""
    return export_target.replace(
        {name: df.select(*PUBLISHED_SCHEMAS[name]) for name, df in tables.items()}
    )


def verify_export(warehouse: Warehouse, name: str, exported: DataFrame) -> Report:
    """Run the data contract checks for the named export and store the report."""
    results = evaluate_checks(exported, CONTRACT_CHECKS[name]).drop("column_name")
    return store_report(warehouse, f"contract_checks_{name}", results)


@job
def export_gold_parquet(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Export the three gold tables under their published names and profile the exported columns.

    ``sessions.parquet``, ``lap_times.parquet`` and ``driver_season_stats.parquet`` are replaced
    only after all three have been written. `export` defaults to the warehouse's ``exports`` folder.
    """
    warehouse = Warehouse(spark, target)
    gold_tables = get_or_build_gold_tables(Timing.of(spark, source), warehouse)
    profile = profile_columns(
        spark, export_tables(get_export_target(warehouse, export), gold_tables)
    )
    return profile.withColumnRenamed("table_name", "export_name")


@job
def contract_checks_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the sessions and validate their keys, session types, start times and seasons."""
    sessions = Timing.of(spark, source).sessions
    return _export_and_verify(Warehouse(spark, target), "sessions", sessions)


@job
def contract_checks_lap_times(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the laps and validate their keys, compounds, lap numbers and durations."""
    laps = Timing.of(spark, source).laps(*MEASURES)
    return _export_and_verify(Warehouse(spark, target), "lap_times", laps)


@job
def contract_checks_driver_season_stats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the season statistics and validate their keys, names, counts and times."""
    stats = Timing.of(spark, source).season_stats()
    return _export_and_verify(Warehouse(spark, target), "driver_season_stats", stats)


def _export_and_verify(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    # Use a separate folder so a single-table export never overwrites the full export.
    exported = export_tables(warehouse.release(f"single_exports.{name}"), {name: df})
    return verify_export(warehouse, name, exported[name]).results
