"""Skew detection and skew-tolerant joins."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, struct, when, xxhash64

from lapwing.functions.columns import all_not_null, alias_columns
from lapwing.operators.frames import union_all
from lapwing.settings import SKEW_THRESHOLD_ROWS, SMALL_INPUT_BYTES, TASK_ROWS
from lapwing.sources.scratch import materialize

# Selects skewed groups: a predicate on the group columns, or True for all and False for none.
SkewCondition = Column | bool

_SAMPLE_ROWS_PER_SKEWED_GROUP = 100
_MAX_LISTED_GROUPS = 1_000


class GroupSizes(NamedTuple):
    """The condition selecting skewed groups, and the estimated row count across all groups."""

    crowded: SkewCondition
    rows: int


def is_small(df: DataFrame) -> bool:
    """Return whether the files behind `df` are small, which does not imply a low row count."""
    return _estimate_size_bytes(df) < SMALL_INPUT_BYTES.get(df.sparkSession)


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether `lookup_df` is within Spark's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(lookup_df)
        <= lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def detect_skewed_groups(group: Sequence[str], *dfs: DataFrame) -> SkewCondition:
    """Detect groups in `dfs` that are too large for one task; see `estimate_group_sizes`."""
    return estimate_group_sizes(group, *dfs).crowded


def estimate_group_sizes(group: Sequence[str], *dfs: DataFrame) -> GroupSizes:
    """Estimate group sizes across `dfs` by sampling their keys.

    Groups with a null in their key are ignored. If there are too many skewed groups to list, all
    groups are treated as skewed. Small files are sampled too, since duplicates compress very well.
    """
    threshold = SKEW_THRESHOLD_ROWS.get(dfs[0].sparkSession)
    sample_threshold = min(threshold, _SAMPLE_ROWS_PER_SKEWED_GROUP)
    fingerprint = xxhash64(*group)
    key_if_skewed = when(
        col("count") >= sample_threshold, struct(group[0], "_fingerprint")
    )
    # All non-skewed groups are aggregated into a single row with a null key.
    counts = (
        union_all(df.select(*group) for df in dfs)
        .where(all_not_null(group))
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(group[0], fingerprint.alias("_fingerprint"))
        .count()
        .groupBy(key_if_skewed.alias("crowded"))
        .agg(F.sum("count").alias("sampled"))
        .orderBy(desc("sampled"))
        .take(_MAX_LISTED_GROUPS + 2)
    )
    skewed_keys = [key for key, _ in counts if key is not None]
    if len(skewed_keys) > _MAX_LISTED_GROUPS:
        return GroupSizes(True, sum(df.count() for df in dfs))
    estimated_rows = (
        sum(sample_count for _, sample_count in counts) * threshold // sample_threshold
    )
    if not skewed_keys:
        return GroupSizes(False, estimated_rows)
    first_values, fingerprints = zip(*skewed_keys)
    # Redundant with the fingerprint check, but enables Parquet predicate pushdown to skip files.
    pushdown_filter = col(group[0]).isin(*first_values)
    return GroupSizes(
        all_not_null(group) & pushdown_filter & fingerprint.isin(*fingerprints),
        estimated_rows,
    )


def split_by_skew(
    df: DataFrame, skew_condition: SkewCondition
) -> dict[bool, DataFrame]:
    """Split `df` into non-skewed (False) and skewed (True) rows; a bool gives a single entry."""
    if isinstance(skew_condition, bool):
        return {skew_condition: df}
    return {False: df.where(~skew_condition), True: df.where(skew_condition)}


def spread(df: DataFrame, key: Sequence[str], expected_rows: int) -> DataFrame:
    """Repartition `df` by `key`, scaling the partition count to keep partition sizes bounded.

    Spark sizes partitions by compressed bytes, which for narrow rows greatly underestimates the
    memory needed to sort and aggregate them, and never exceeds the shuffle partition setting.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(expected_rows / TASK_ROWS.get(spark))
    if num_partitions <= 1:
        return df.repartition(*key)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a lookup table with few rows per key.

    Spark broadcasts a small lookup. For a larger one, adaptive query execution splits a hot key
    across tasks, but only if both sides come directly from a shuffle and no downstream step reuses
    that partitioning. Joining on a copy of the key, made by an identity expression that is opaque
    to the optimizer, ensures both.
    """
    first_col, *other_cols = join_key
    key_copy = greatest(first_col, first_col)
    lookup_df = lookup_df.withColumn("_lookup_key", key_copy).drop(first_col)
    joined_df = df.withColumn("_lookup_key", key_copy).join(
        lookup_df, ["_lookup_key", *other_cols], how
    )
    return joined_df.drop("_lookup_key")


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to `lookup_df` if it is too large to broadcast.

    Spark would otherwise use a sort-merge join, in which each task buffers its partition of the
    large side. A hash join streams that side and holds only the lookup partition, which cannot
    spill: use it for tables that are far smaller than the other side and have few rows per key.
    """
    # The hint would also prevent a broadcast join.
    return lookup_df if can_broadcast(lookup_df) else lookup_df.hint("shuffle_hash")


def with_group_totals(
    df: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group `aggregates` to each row, treating null as a regular key value.

    Unlike a window over the group, this does not force all of a group's rows into one task.
    """
    keyed_df = materialize(df).withColumn("_group", struct(*group))
    totals_df = keyed_df.groupBy("_group").agg(*alias_columns(**aggregates))
    return join_lookup(keyed_df, totals_df, ["_group"]).drop("_group")


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
