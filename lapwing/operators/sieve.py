"""Bloom filter pre-filtering to reduce shuffle volume in selective joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from lapwing.functions.columns import coalesce_false
from lapwing.operators.skew import is_small, join_lookup

# The filter has at most 2 ** _WORD_INDEX_BITS 64-bit words, which bounds the broadcast size.
_WORD_INDEX_BITS = 21


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, join_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` and rows that cannot, via a blocked Bloom filter.

    Beyond about 50 million keys, the filter saturates and the false positive rate climbs.
    """
    key_hash = xxhash64(*join_key)
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS).alias("_word")
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed_df = df.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = coalesce_false(col("_bits").bitwiseAND(mask) == mask)
    return tuple(
        probed_df.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def join_with_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, semi or anti join to a materialized table, shuffling only the rows that may match.

    Skips the Bloom filter if `lookup_df` is small, or if broadcast joins are disabled.
    """
    if is_small(lookup_df):
        return join_lookup(df, broadcast(lookup_df), join_key, how)
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return join_lookup(df, lookup_df, join_key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_key)
    joined_df = join_lookup(candidates_df, lookup_df, join_key, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df
