"""Define declarative data quality checks and evaluate them in groups to reduce table scans."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit

from lapwing.operators.frames import union_all
from lapwing.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Check(NamedTuple):
    """A data quality check, where `violations` is a SQL aggregate over the table's rows.

    If `per` is set, the aggregate runs over the distinct values of those columns instead, with
    each value's row count available as `occurrences`.
    """

    name: str
    violations: str
    per: Sequence[str] = ()
    column_name: str = ""


class Report(NamedTuple):
    """The stored results of a set of checks and whether they all passed."""

    name: str
    results: DataFrame
    passed: bool


def build_row_check(name: str, condition: str, column_name: str = "") -> Check:
    """Build a check that counts rows matching `condition`. A null result is not a violation."""
    return Check(name, f"count_if({condition})", column_name=column_name)


def build_uniqueness_check(
    name: str, key_columns: Sequence[str], among: str = "true"
) -> Check:
    """Build a check that counts duplicate rows, excluding the first row of each key."""
    return Check(name, f"sum(occurrences - 1) FILTER (WHERE {among})", per=key_columns)


def build_distinct_value_check(
    name: str, columns: Sequence[str], condition: str
) -> Check:
    """Build a check that counts the distinct values of `columns` matching `condition`."""
    return Check(
        name, f"count_if({condition})", per=columns, column_name=",".join(columns)
    )


def build_not_in_condition(column_name: str, accepted_values: Sequence[str]) -> str:
    """Build a SQL condition that matches non-null column values outside `accepted_values`."""
    return f"{column_name} NOT IN ({', '.join(map(repr, accepted_values))})"


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, even if `df` is empty. Checks with the same `per` share a scan."""
    check_groups = defaultdict(list)
    for check in checks:
        check_groups[tuple(check.per)].append(check)
    results = union_all(
        _evaluate_check_group(df, columns, group)
        for columns, group in check_groups.items()
    )
    return results.withColumn("passed", col("violations") == 0)


def store_report(warehouse: Warehouse, name: str, results: DataFrame) -> Report:
    """Write `results` to ``monitoring.<name>``, counting failed checks during the write."""
    observation = Observation()
    observed_df = results.observe(observation, count_if(~col("passed")).alias("failed"))
    stored_df = warehouse.replace(f"monitoring.{name}", observed_df)
    failed_count = observation.get["failed"]
    logger.log(
        logging.ERROR if failed_count else logging.INFO,
        "%s: %d failed",
        name,
        failed_count,
    )
    return Report(name, stored_df, passed=failed_count == 0)


def _evaluate_check_group(
    df: DataFrame, group_columns: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    if group_columns:
        occurrences_df = df.groupBy(*group_columns).agg(count("*").alias("occurrences"))
    else:
        occurrences_df = df.withColumn("occurrences", lit(1))
    result_exprs = (
        expr(
            f"""struct({check.name!r} AS check_name, {check.column_name!r} AS column_name,
                       coalesce(sum(occurrences), 0) AS checked_rows,
                       coalesce({check.violations}, 0) AS violations)"""
        )
        for check in checks
    )
    return occurrences_df.agg(array(*result_exprs).alias("results")).select(
        inline("results")
    )
