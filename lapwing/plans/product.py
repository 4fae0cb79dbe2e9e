"""Run the end-to-end pipeline: load, build, test, export and verify."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapwing.plans.build import Build
from lapwing.plans.export import get_export_target, export_tables, verify_export
from lapwing.plans.ingest import load_all_endpoints, report_requests
from lapwing.quality.checks import Report
from lapwing.quality.gold import verify_models
from lapwing.quality.incidents import ERROR, record_incident_if_any
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.landing import read_landing
from lapwing.sources.warehouse import Warehouse


class PipelineResult(NamedTuple):
    exports: dict[str, DataFrame]
    reports: list[Report]

    @property
    def passed(self) -> bool:
        return all(report.passed for report in self.reports)


def run_pipeline(
    warehouse: Warehouse, landing: DataFrame, export: str | None = None
) -> PipelineResult:
    """Run the pipeline from landed responses to verified exports, with no other inputs or outputs.

    Failed requests, tests and checks are written to the warehouse's ``monitoring`` layer. They
    neither drop rows nor stop the run, but a failed test or check is recorded as an error.
    """
    spark = warehouse.spark
    build = Build(warehouse, load_all_endpoints(warehouse, landing))
    gold_tables, _ = run_concurrently(
        spark, build.everything, partial(report_requests, warehouse, landing)
    )
    model_report = verify_models(warehouse, gold_tables)
    exports = export_tables(get_export_target(warehouse, export), gold_tables)
    export_checks = (
        partial(verify_export, warehouse, name, df) for name, df in exports.items()
    )
    reports = [model_report, *run_concurrently(spark, *export_checks)]
    for name, results, passed in reports:
        if not passed:
            record_incident_if_any(
                warehouse, ERROR, f"failures in {name}", results.where("NOT passed")
            )
    return PipelineResult(exports, reports)


@job
def landing_to_exports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the landing zone and return the exported season statistics."""
    result = run_pipeline(Warehouse(spark, target), read_landing(spark, source), export)
    return result.exports["driver_season_stats"]
