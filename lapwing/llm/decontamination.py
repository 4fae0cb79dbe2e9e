"""Detect benchmark passages in a corpus with spaced seeds, using only Spark SQL functions.

A seed hashes the tokens that a fixed mask selects from a start position and skips the rest. A
passage with a few substituted tokens therefore still shares a seed with the original, even when no
contiguous n-gram with as many tokens matches. Matching seeds only produce candidate alignments,
which are then verified token by token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from lapwing.functions.columns import alias_columns, coalesce_zero
from lapwing.llm.documents import bind, coalesce_empty, stage_to_storage
from lapwing.llm.sieve import selective_inner_join, selective_anti_join
from lapwing.operators.skew import join_lookup
from lapwing.settings import Setting

# Maximum number of benchmark seeds (about 60 bytes each) to broadcast. Larger sets are shuffled.
MAX_BROADCAST_SEEDS = Setting("spark.lapwing.llm.broadcastSeeds", 2_000_000)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `window` aligned tokens with at most `substitutions` mismatches.

    In each mask, ``#`` marks a token included in the seed. The masks must be lossless: for any
    substitution positions, at least one mask must fit in the window without using any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("######", "##--#-#--##")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per row of `docs`, flagging whether its `text` overlaps a benchmark item.

    `benchmark` must have `item_id` and `text`. Tokens are lowercased runs of letters and digits.
    Items too short to allow substitutions must appear in full. Items shorter than every mask never
    match, nor do null or empty texts. Null and duplicate ids are allowed.

    Returns `doc_id`, `contaminated`, `item_ids` in ascending order and `matched_tokens`, the maximum
    number of matching tokens in any one alignment with those items (0 if there are none).
    """
    keyed_docs = docs.select("doc_id", _key())
    return join_lookup(
        keyed_docs, _find_leaks(docs, benchmark, config), ["key"], "left"
    ).select(
        "doc_id",
        *alias_columns(
            contaminated=col("matched_tokens").isNotNull(),
            item_ids=coalesce("item_ids", array()),
            matched_tokens=coalesce_zero("matched_tokens"),
        ),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, leaving the rest unchanged."""
    keyed_docs = docs.select(_key(), struct("*").alias("row"))
    return selective_anti_join(
        keyed_docs, _find_leaks(docs, benchmark, config), ["key"]
    ).select("row.*")


def _key() -> Column:
    return struct("doc_id", xxhash64("text").alias("content")).alias("key")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the `key`, `item_ids` and `matched_tokens` of each contaminated document."""
    items = stage_to_storage(
        benchmark.select("item_id", _tokenize().alias("item_tokens"))
        .distinct()
        .withColumn("item", xxhash64("item_id", "item_tokens"))
    )
    items_with_size = items.select(
        "item", *alias_columns(tokens="item_tokens", size=size("item_tokens"))
    )
    item_seeds = _generate_seeds(items_with_size, config.masks).where("is_whole")
    item_seeds = item_seeds.select(
        "item", "size", "seed", *alias_columns(item_start="start")
    )
    doc_seeds = _generate_seeds(
        docs.select(_key(), _tokenize().alias("tokens")), config.masks
    )
    if item_seeds.count() <= MAX_BROADCAST_SEEDS.get(docs.sparkSession):
        seed_matches = doc_seeds.join(broadcast(item_seeds), "seed")
    else:
        seed_matches = selective_inner_join(doc_seeds, item_seeds, ["seed"])
    alignment = struct(
        "item", "size", (col("start") - col("item_start")).alias("shift")
    )
    candidates = stage_to_storage(
        seed_matches.groupBy("key").agg(collect_set(alignment).alias("alignments"))
    )

    # Limit shuffle size by keeping only the tokens that the item covers in each alignment.
    token_slice = F.slice("tokens", greatest("shift", lit(0)) + 1, col("size"))
    aligned = (
        selective_inner_join(docs.select(_key(), "text"), candidates, ["key"])
        .select("key", "alignments", _tokenize().alias("tokens"))
        .select("key", "tokens", inline_outer("alignments"))
        .select(
            "key",
            "item",
            *alias_columns(stretch=token_slice, overhang=least("shift", lit(0))),
        )
    )

    def position_if_match(token: Column, pos: Column) -> Column:
        return when(token == get("stretch", pos + col("overhang")), pos)

    match_positions = array_compact(transform("item_tokens", position_if_match))
    min_matches = least(size("item_tokens"), lit(config.window - config.substitutions))

    def count_if_dense(positions: Column) -> Column:
        spans = transform(
            positions, lambda pos, index: get(positions, index + min_matches - 1) - pos
        )
        return when(array_min(spans) < config.window, size(positions))

    return stage_to_storage(
        join_lookup(aligned, items, ["item"])
        .select(
            "key", "item_id", bind(match_positions, count_if_dense).alias("matched")
        )
        .where("matched IS NOT NULL")
        .groupBy("key")
        .agg(
            *alias_columns(
                item_ids=sort_array(collect_set("item_id")),
                matched_tokens=F.max("matched"),
            )
        )
    )


def _tokenize() -> Column:
    return array_remove(split(lower(coalesce_empty("text")), r"[^\p{L}\p{N}]+"), "")


def _generate_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Emit one `seed` row per mask and `start` in `tokens`. `is_whole` is true if the mask fits."""
    start = col("start")
    num_tokens = size("tokens")
    last_start = greatest(num_tokens - min(map(len, masks)), lit(0))
    stack_values = []
    for mask_index, mask in enumerate(masks):
        seed_tokens = (get("tokens", start + offset) for offset in _mask_offsets(mask))
        stack_values += [
            xxhash64(lit(mask_index), *seed_tokens),
            start + len(mask) <= num_tokens,
        ]
    return (
        df.withColumn("start", explode(sequence(lit(0), last_start)))
        .select("*", stack(lit(len(masks)), *stack_values).alias("seed", "is_whole"))
        .drop("tokens")
    )
