"""Skew-tolerant pair generation and co-occurrence counts for members of the same group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapwing.functions.columns import alias_columns
from lapwing.operators.frames import union_all
from lapwing.operators.skew import join_lookup, with_group_totals
from lapwing.settings import SHUFFLE_PARTITIONS
from lapwing.sources.scratch import materialize

# Pairs are enumerated explicitly for groups up to this size.
SMALL_GROUP_THRESHOLD = 16
# Approximate number of members on each side of a self-join tile.
TILE_SIDE = 256


def generate_group_pairs(df: DataFrame, group: Sequence[str], member: str) -> DataFrame:
    """Return each pair of distinct members in a group once, as structs `a` (the lower) and `b`.

    Use this only when the pairs themselves are needed. A large group's self-join is split into
    square tiles, each with its own join key, to limit each task's output to the size of a tile.
    """
    payload = struct(*(name for name in df.columns if name not in group))
    num_blocks = ceil(col("_size") / TILE_SIDE)
    members = with_group_totals(df, group, _size=count("*")).select(
        *group,
        *alias_columns(
            row=payload, block=pmod(xxhash64(member), num_blocks), blocks=num_blocks
        )
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    left = members.select(
        *group, *alias_columns(a="row", block_a="block", block_b=all_blocks)
    )
    right = members.select(
        *group, *alias_columns(b="row", block_a=all_blocks, block_b="block")
    )
    tile_key = [*group, "block_a", "block_b"]
    # By default, Spark would size partitions by the join's input, which is far below its output.
    num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
    return (
        left.repartition(num_partitions, *tile_key)
        .join(right.hint("merge"), tile_key)
        .where(col("a")[member] < col("b")[member])
        .select(*group, "a", "b")
    )


def count_partners(memberships: DataFrame) -> DataFrame:
    """Return the exact number of distinct other members that share a group with each `member`.

    `memberships` has one row per `group` and `member`, with the group's `size`. Pairs are
    enumerated for small groups. Large groups are counted by cohort: members of exactly the same
    large groups, who therefore have the same partners through those groups.
    """
    small_groups = memberships.where(col("size") <= SMALL_GROUP_THRESHOLD)
    pairs = (
        small_groups.groupBy("group")
        .agg(collect_list("member").alias("members"))
        .select(explode("members").alias("member"), "members")
        .select("member", explode("members").alias("partner"))
        .distinct()
    )
    large_groups = memberships.where(col("size") > SMALL_GROUP_THRESHOLD)
    if large_groups.isEmpty():
        counts = [pairs.select("member", lit(1).alias("partners"))]
    else:
        counts = _count_partners_by_cohort(pairs, large_groups)
    # Subtract 1 because every member was counted as its own partner.
    return (
        union_all(counts)
        .groupBy("member")
        .agg((F.sum("partners") - 1).alias("partners"))
    )


def _count_partners_by_cohort(
    small_group_pairs: DataFrame, large_groups: DataFrame
) -> list[DataFrame]:
    """Return partial counts of partners in large groups and of partners only in small groups."""
    # Use a 128-bit fingerprint of each member's set of groups, which may be too large to collect.
    hashes = (bit_xor(xxhash64(lit(seed), "group")) for seed in range(2))
    cohorts = materialize(
        large_groups.groupBy("member").agg(array(*hashes).alias("cohort"))
    )
    cohort_sizes = cohorts.groupBy(col("cohort").alias("other")).agg(
        count("*").alias("partners")
    )
    group_cohorts = (
        join_lookup(large_groups, cohorts, ["member"])
        .select("group", "cohort")
        .distinct()
    )
    cohort_pairs = generate_group_pairs(group_cohorts, ["group"], "cohort").selectExpr(
        "stack(2, a.cohort, b.cohort, b.cohort, a.cohort) AS (cohort, other)"
    )
    cohort_pairs = materialize(
        cohort_pairs.union(cohorts.select("cohort", "cohort")).distinct()
    )

    partners_per_cohort = (
        join_lookup(cohort_pairs, cohort_sizes, ["other"])
        .groupBy("cohort")
        .sum("partners")
    )
    large_group_counts = join_lookup(
        cohorts, partners_per_cohort.toDF("cohort", "partners"), ["cohort"]
    )

    pairs = join_lookup(small_group_pairs, cohorts, ["member"], "left")
    pairs = join_lookup(pairs, cohorts.toDF("partner", "other"), ["partner"], "left")
    small_group_only_pairs = join_lookup(
        pairs, cohort_pairs, ["cohort", "other"], "left_anti"
    )
    return [
        large_group_counts.select("member", "partners"),
        small_group_only_pairs.select("member", lit(1).alias("partners")),
    ]
