"""Validation of the gold tables against their declared schemas and constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit

from lapwing.functions.columns import alias_columns
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.plans.build import get_or_build_gold_tables
from lapwing.quality.checks import (
    Report,
    evaluate_checks,
    build_not_in_condition,
    store_report,
)
from lapwing.quality.declared import ACCEPTED_VALUES, MODEL_TESTS, get_required_columns
from lapwing.registry import job
from lapwing.sources.schemas import PUBLISHED_SCHEMAS
from lapwing.sources.warehouse import Warehouse


def verify_models(warehouse: Warehouse, gold_tables: Mapping[str, DataFrame]) -> Report:
    """Run all model tests on `gold_tables`, which is keyed by published table name."""
    results = union_all(
        evaluate_checks(gold_tables[name], tests).select(
            *alias_columns(model=lit(f"gold_{name}"), test="check_name"),
            "column_name",
            col("violations").alias("failures"),
            "passed",
        )
        for name, tests in MODEL_TESTS.items()
    )
    return store_report(warehouse, "model_tests", results)


def conformance(table_name: str, df: DataFrame) -> DataFrame:
    """Validate `df` against each declared column of the table, treating missing columns as null."""
    actual_types = dict(df.dtypes)

    def build_column_check(column_name: str, declared_type: str) -> Column:
        value_sql = column_name if column_name in actual_types else "NULL"
        is_required = column_name in get_required_columns(table_name)
        accepted_values = ACCEPTED_VALUES.get(column_name)
        enum_violation_sql = (
            build_not_in_condition(f"string({value_sql})", accepted_values)
            if accepted_values
            else "false"
        )
        return expr(
            f"""struct({column_name!r} AS column_name, {declared_type!r} AS declared_type,
                       {actual_types.get(column_name) == declared_type} AS type_matches,
                       {is_required} AS required,
                       count_if({is_required} AND {value_sql} IS NULL) AS null_violations,
                       count_if({enum_violation_sql}) AS enum_violations)"""
        )

    column_checks = array(
        *(build_column_check(*field) for field in PUBLISHED_SCHEMAS[table_name].items())
    )
    return (
        df.agg(column_checks.alias("verdicts"))
        .select(lit(f"gold_{table_name}").alias("model"), inline("verdicts"))
        .withColumn(
            "passed", expr("type_matches AND null_violations + enum_violations = 0")
        )
    )


@job
def run_model_tests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Test the gold tables for nulls, duplicate keys and invalid values, with one row per test.

    Use `verify_models` or the CLI exit status to get the overall pass/fail result as well.
    """
    warehouse = Warehouse(spark, target)
    return verify_models(
        warehouse, get_or_build_gold_tables(Timing.of(spark, source), warehouse)
    ).results


@job
def check_schema_conformance(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Check the stored gold tables against their declared types, nullability and accepted values."""
    gold_tables = get_or_build_gold_tables(
        Timing.of(spark, source), Warehouse(spark, target)
    )
    return union_all(conformance(name, df) for name, df in gold_tables.items())
