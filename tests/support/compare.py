"""Helpers for comparing a job's output with expected rows or its reference SQL definition."""

import io
import math
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapwing.definitions import load_definition


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with decimals as strings."""
    df = df.select(*columns or df.columns)
    rows = df.orderBy(*df.columns).toArrow().to_pylist()
    return [
        tuple(
            str(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in rows
    ]


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def compute_expected_rows(source: str, job_name: str) -> pa.Table:
    return run_sql(source, load_definition(job_name))


def assert_matches_definition(actual: DataFrame, source: str, job_name: str) -> None:
    assert_same_table(actual.toArrow(), compute_expected_rows(source, job_name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and tiny float differences."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if actual_col.equals(expected_col):
            continue
        for index, values in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist())
        ):
            assert _values_equal(*values), (
                field.name,
                actual.slice(index, 1).to_pylist(),
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
