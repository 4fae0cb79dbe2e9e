"""Command-line interface: ``python -m lapwing <job> --source <folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapwing.models.timing import Source, Timing
from lapwing.quality.incidents import ERROR, get_incident_log
from lapwing.registry import Job, get_all_jobs
from lapwing.session import get_session
from lapwing.sources.warehouse import Warehouse

# Exit code for a job that completed but found data quality errors.
DATA_QUALITY_FAILURE = 3

_HELP = {
    "built": "warehouse whose gold tables are reused, and without --source its loaded tables too",
    "target": "warehouse to write to (default: the built one, or a new one in the shared folder)",
    "export": "folder of the exports (default: exports in the warehouse)",
    "landing": "folder that holds api_responses.parquet (default: the source)",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if not (options["source"] or options.get("built")):
        parser.error("--source is required")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return run(get_session(), **options)


def run(
    spark: SparkSession,
    job: Job,
    source: str | None,
    built: str | None = None,
    output: str | None = None,
    **options,
) -> int:
    """Run a job, write or show its result, and return the exit code."""
    started_at = datetime.now(UTC)
    warehouse = (
        Warehouse(spark, options["target"] or built) if "target" in options else None
    )
    if warehouse:
        options["target"] = warehouse.root
        print(f"warehouse: {warehouse.root}")
    result = job(spark, _open(spark, source, built), **options)
    if output:
        result.write.parquet(output)
        result = spark.read.parquet(output)
    else:
        result.show(50, truncate=False)
    failed = _has_failed_check(result) or (
        warehouse and _has_error(warehouse, started_at)
    )
    return DATA_QUALITY_FAILURE if failed else 0


def _open(spark: SparkSession, source: str | None, built: str | None) -> Source:
    if not source:
        return Timing.from_loads(Warehouse(spark, built))
    return Timing.of(spark, source, built) if built else source


def _has_failed_check(result: DataFrame) -> bool:
    return "passed" in result.columns and not result.where("NOT passed").isEmpty()


def _has_error(warehouse: Warehouse, since: datetime) -> bool:
    errors = get_incident_log(warehouse).read().where(col("severity") == ERROR)
    return not errors.where(col("recorded_at") >= since).isEmpty()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapwing", description="Run a job on timing data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("--source", help="folder of <table>.parquet inputs")
        subparser.add_argument(
            "--output", help="new folder for the result (default: show 50 rows)"
        )
        _, source, *extra_parameters = inspect.signature(job).parameters.values()
        if source.annotation == Source:
            subparser.add_argument("--built", help=_HELP["built"])
        for parameter in extra_parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs_by_type = {
        int: {"type": int},
        datetime: {"type": _parse_timestamp},
        Sequence[datetime]: {"type": _parse_timestamp, "nargs": "*"},
    }
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help=_HELP.get(parameter.name, "default: %(default)s"),
        **kwargs_by_type.get(parameter.annotation, {}),
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
