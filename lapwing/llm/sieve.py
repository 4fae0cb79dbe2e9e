"""Selective joins that use a Bloom filter to avoid shuffling texts that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lapwing.operators.sieve import split_by_bloom_filter
from lapwing.operators.skew import join_lookup


def selective_inner_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join a wide DataFrame with a materialised lookup table that matches few of its rows."""
    return join_lookup(
        split_by_bloom_filter(df, lookup_df, join_keys)[0], lookup_df, join_keys
    )


def selective_anti_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti join a wide DataFrame with a materialised lookup table that matches few of its rows."""
    candidate_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_keys)
    return unmatched_df.unionByName(
        join_lookup(candidate_df, lookup_df.select(*join_keys), join_keys, "left_anti")
    )
