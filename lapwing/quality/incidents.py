"""The log of data quality errors and warnings, stored in ``monitoring.incidents``.

Recording an incident never stops a job. The CLI fails any run that recorded an error.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, lit

from lapwing.functions.columns import alias_columns
from lapwing.sources.tables import GrowingTable
from lapwing.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ERROR = "error"
WARNING = "warning"

_LOG_LEVELS = {ERROR: logging.ERROR, WARNING: logging.WARNING}
_MAX_LOGGED_FINDINGS = 20
_INCIDENT_SCHEMA = {
    "recorded_at": "timestamp",
    "severity": "string",
    "problem": "string",
    "subject": "string",
    "row_count": "bigint",
}


def get_incident_log(warehouse: Warehouse) -> GrowingTable:
    return warehouse.growing_table("monitoring.incidents", _INCIDENT_SCHEMA)


def record(
    warehouse: Warehouse, severity: str, problem: str, findings: DataFrame
) -> None:
    """Store all `findings` (rows of `subject` and `row_count`) and log the first few."""
    sample_rows = findings.take(_MAX_LOGGED_FINDINGS)
    for row in sample_rows:
        logger.log(
            _LOG_LEVELS[severity], "%s: %r (%d)", problem, row.subject, row.row_count
        )
    if sample_rows:
        metadata_columns = alias_columns(
            recorded_at=current_timestamp(),
            severity=lit(severity),
            problem=lit(problem),
        )
        get_incident_log(warehouse).commit(
            findings.select(*metadata_columns, "subject", "row_count")
        )


def record_incident_if_any(
    warehouse: Warehouse, severity: str, problem: str, df: DataFrame
) -> None:
    """Record an incident with the row count of `df`, unless it is empty."""
    total = df.agg(*alias_columns(subject=lit("rows"), row_count=count("*")))
    record(warehouse, severity, problem, total.where("row_count > 0"))
