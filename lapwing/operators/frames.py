"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, max_by, struct

from lapwing.functions.columns import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_top_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Iterable[str],
) -> DataFrame:
    """Return `columns` from each key's top row by `order_by` (descending, nulls last).

    Uses an aggregation instead of a window so that a hot key's rows are reduced map-side rather
    than shuffled to a single task.
    """
    top_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*key).agg(top_row.alias("best")).select(*key, "best.*")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it needs no Python worker."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))
