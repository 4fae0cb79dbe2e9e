"""Column-level data profiling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampType,
)

from lapwing.functions.columns import alias_columns, sum_if
from lapwing.operators.frames import create_literal_df, union_all


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its `position` and row, non-null and distinct counts.

    All columns are unpivoted to integers or strings and aggregated together. One `count_distinct`
    per column would copy every row at its full width once per column.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_fields = enumerate(df.schema, start=len(column_metadata))
        stack_args = ", ".join(
            f"{index}, {_build_integer_and_string_sql(field)}"
            for index, field in indexed_fields
        )
        stack_sql = f"stack({len(df.columns)}, {stack_args}) AS (number, whole, text)"
        unpivoted_dfs.append(df.selectExpr(stack_sql))
        column_metadata += [
            {"table_name": table_name, "column_name": name, "position": position}
            for position, name in enumerate(df.columns, start=1)
        ]
    has_value = expr("whole IS NOT NULL OR text IS NOT NULL")
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("number", "whole", "text")
        .count()
        .groupBy("number")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                non_null_count=sum_if(has_value, "count"),
                distinct_count=count_if(has_value),
            )
        )
    )
    metadata_df = create_literal_df(
        spark,
        ({"number": index, **column} for index, column in enumerate(column_metadata)),
        "number int, table_name string, column_name string, position int",
    )
    # `counts` has at most one row per column, so it is safe to broadcast.
    return (
        metadata_df.join(broadcast(counts), "number", "left").drop("number").fillna(0)
    )


def _build_integer_and_string_sql(field: StructField) -> str:
    """Build SQL that uniquely encodes each value as a (bigint, string) pair with one side null."""
    match field.dataType:
        case IntegralType() | BooleanType():
            integer_sql = f"bigint({field.name})"
        case DecimalType(precision=precision, scale=scale) if precision <= 18:
            integer_sql = f"bigint({field.name} * {10**scale})"
        case TimestampType():
            integer_sql = f"unix_micros({field.name})"
        case _:
            return f"bigint(NULL), string({field.name})"
    return f"{integer_sql}, string(NULL)"
