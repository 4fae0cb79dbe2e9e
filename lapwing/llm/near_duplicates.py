"""Near-duplicate document detection using ProbMinHash signatures of weighted word shingles.

Exact duplicates are merged first. Distinct texts whose signatures match on a whole band share an
LSH bucket. Every edge within a bucket is verified on the texts, without enumerating all pairs:

1. Each member is compared with the bucket's pivot. This connects a group of near duplicates in
   linear time, regardless of its size.
2. If a bucket still spans several components, members outside the largest one are compared with
   all other members, in tiles of bounded size. No edge that could merge two components is missed.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from lapwing.functions.columns import alias_columns
from lapwing.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, mix64
from lapwing.llm.documents import (
    DOCUMENT_KEY,
    select_texts_with_id,
    wrap_with_key,
    deduplicate_by_document_key,
    stage_to_storage,
)
from lapwing.llm.memory import release_unused, small_batches
from lapwing.llm.probminhash import (
    Bag,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from lapwing.llm.sieve import split_by_bloom_filter
from lapwing.llm.text import Bags, Words, text_blocks
from lapwing.operators.components import with_connected_component
from lapwing.operators.frames import get_top_row_per_key, union_all
from lapwing.operators.skew import join_lookup
from lapwing.settings import SHUFFLE_PARTITIONS, Setting

# Approximate amount of text on each side of a tile, in bytes.
TILE_BYTES = Setting("spark.lapwing.llm.tileBytes", 2**21)

# Per-text overhead when sizing tiles, to account for its row of the comparison matrix.
_ROW_BYTES = 2048
# Smaller tiles leave too little unused memory to be worth releasing.
_LARGE_TILE_BYTES = 2**19
_EDGE_SCHEMA = "source bigint, target bigint"


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Shingles are weighted by frequency. With the default bands, the probability that a pair shares
    no bucket is 1 in 17,000 at the threshold, and 1 in 30 billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    def bags(self, texts: pa.Array) -> Bags:
        return Words.of(texts).shingles(self.shingle_words)

    def holds(self, left: Bag, right: Bag) -> bool:
        return similarity(left, right) >= self.threshold - 1e-9


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `cluster_id`, `cluster_size` and `is_representative` for each input row.

    A cluster is a connected component of the near-duplicate graph. Its id is its lowest `doc_id`,
    whose text is the representative, and its size is its row count. A text shorter than a shingle
    matches only texts with the same words. A row with no words or no id forms a singleton cluster.
    """
    with small_batches(docs.sparkSession):
        return _assign_clusters(docs, likeness).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative row of each cluster, unchanged. See `cluster_near_duplicates`.

    Rows with the same id and text are deduplicated.
    """
    with small_batches(docs.sparkSession):
        clustered = stage_to_storage(
            _assign_clusters(docs, likeness).where("cluster_size > 1").distinct()
        )
    rows = wrap_with_key(docs)
    candidates, singletons = split_by_bloom_filter(
        rows.where("doc_id IS NOT NULL"), clustered, DOCUMENT_KEY
    )
    duplicates = clustered.where("NOT is_representative")
    deduplicated = deduplicate_by_document_key(candidates).join(
        duplicates, DOCUMENT_KEY, "left_anti"
    )
    return union_all([singletons, deduplicated, rows.where("doc_id IS NULL")]).select(
        "row.*"
    )


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    hashed_docs = stage_to_storage(
        wrap_with_key(docs)
        .select(*DOCUMENT_KEY, unhex(sha2("row.text", 256)).alias("digest"), "row.text")
        .withColumn("load", octet_length("text").cast("bigint") + _ROW_BYTES)
        .mapInArrow(
            partial(_compute_lsh_buckets, likeness),
            "doc_id bigint, variant int, digest binary, load bigint, buckets array<bigint>",
        )
    )
    is_eligible = col("doc_id").isNotNull() & (size("buckets") > 0)
    # Each node represents all exact duplicates of a text. Node ids follow document order.
    nodes = stage_to_storage(
        hashed_docs.where(is_eligible)
        .groupBy("digest")
        .agg(
            *alias_columns(
                first=F.min(struct(*DOCUMENT_KEY, "load", "buckets")), copies=count("*")
            )
        )
        .select("digest", "first.*", "copies")
        .orderBy(*DOCUMENT_KEY, "digest")
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(nodes, select_texts_with_id(docs), likeness)
    nodes = stage_to_storage(
        nodes.drop("buckets")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = nodes.groupBy("component").agg(
        *alias_columns(
            cluster_id=F.min("doc_id"),
            cluster_size=F.sum("copies"),
            first_node=F.min("node"),
        )
    )
    clusters_by_digest = join_lookup(
        nodes.select("digest", "node", "component"), clusters, ["component"]
    )
    rows = hashed_docs.select(
        *DOCUMENT_KEY, when(is_eligible, col("digest")).alias("digest")
    )
    return join_lookup(rows, clusters_by_digest, ["digest"], "left").selectExpr(
        *DOCUMENT_KEY,
        "coalesce(cluster_id, doc_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(doc_id = cluster_id AND node = first_node, true) AS is_representative",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of every `node` that shares a bucket with another node."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    members = stage_to_storage(join_lookup(node_buckets, bucket_sizes, ["bucket"]))
    # The pivot is the member with the largest total bucket size. In a group of edited copies this
    # is the original, which may be the only text similar to all of them.
    bucket_totals = members.groupBy("node").agg(F.sum("size").alias("reach"))
    candidates = stage_to_storage(
        nodes.select(*DOCUMENT_KEY, "node", "load").join(bucket_totals, "node")
    )
    pivots = get_top_row_per_key(
        members.join(candidates, "node"), ["bucket"], ["reach", "node"], ["node"]
    )
    members = stage_to_storage(
        join_lookup(members, pivots.toDF("bucket", "pivot"), ["bucket"])
    )
    texts, _ = split_by_bloom_filter(texts, candidates, DOCUMENT_KEY)
    texts = stage_to_storage(
        deduplicate_by_document_key(texts)
        .join(candidates, DOCUMENT_KEY)
        .select("node", "text")
    )

    non_pivots = members.where("node != pivot")
    pairs = non_pivots.select("node", "pivot").distinct().join(texts, "node")
    pairs = join_lookup(pairs, texts.toDF("pivot", "pivot_text"), ["pivot"])
    pivot_edges = pairs.mapInArrow(partial(_verify_pairs, likeness), _EDGE_SCHEMA)
    pivot_components = stage_to_storage(
        with_connected_component(candidates.select("node", "load"), "node", pivot_edges)
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = _find_tile_edges(likeness, tile)
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_unused()
        return edges

    tiles = _tiles(
        stage_to_storage(
            non_pivots.where("size > 2")
            .select("bucket", "node")
            .join(pivot_components, "node")
        )
    )
    tile_edges = (
        join_lookup(tiles, texts, ["node"])
        # Repartition explicitly: Spark would size tasks by bytes, a poor proxy for their compute cost.
        .repartition(SHUFFLE_PARTITIONS.get(nodes.sparkSession), "bucket", "tile")
        .groupBy("bucket", "tile")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )
    partial_components = pivot_components.select("node", col("component").alias("part"))
    return with_connected_component(partial_components, "part", tile_edges).select(
        "node", "component"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Split buckets that span several components into tiles for pairwise comparison.

    Each bucket becomes a grid of tiles. Members outside its largest component are replicated along
    one row (`is_left`), and all members along one column (`is_right`), so every such pair shares a
    tile. If the left side is small, the grid has one row and the largest component is not replicated.
    """
    tile_bytes = TILE_BYTES.get(members.sparkSession)
    grids = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            *alias_columns(
                largest=F.max(struct("load", "component"))["component"],
                height=ceil((F.sum("load") - F.max("load")) / tile_bytes),
                width=ceil(F.sum("load") / tile_bytes),
            )
        )
        .where("height > 0")
    )
    height, width = col("height"), col("width")

    def hash_to_index(axis_size: Column) -> Column:
        return pmod(xxhash64("node"), axis_size)

    is_outside_largest = col("component") != col("largest")
    row_start = hash_to_index(height) * width
    row_tiles = when(
        is_outside_largest, sequence(row_start, row_start + width - 1)
    ).otherwise(array())
    column_tiles = sequence(hash_to_index(width), height * width - 1, width)
    return (
        join_lookup(members, grids, ["bucket"])
        .withColumn("tile", explode(array_union(row_tiles, column_tiles)))
        .select(
            "bucket",
            "tile",
            "node",
            "component",
            *alias_columns(
                is_left=is_outside_largest
                & col("tile").between(row_start, row_start + width - 1),
                is_right=col("tile") % width == hash_to_index(width),
            ),
        )
    )


def _compute_lsh_buckets(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its `buckets`: one hash per band, or an empty list if it has no words."""
    num_registers = likeness.bands * likeness.band_registers
    register_salts = GOLDEN_GAMMA * np.arange(num_registers, dtype=np.uint64)
    for block in text_blocks(batches, 2**18):
        bags = likeness.bags(block["text"])
        has_words = np.diff(bags.bounds) > 0
        register_hashes = mix64(
            compute_signatures(bags, num_registers)[has_words] + register_salts
        )
        buckets = (
            register_hashes.reshape(-1, likeness.band_registers)
            .sum(axis=1)
            .view(np.int64)
        )
        bucket_lists = pa.ListArray.from_arrays(
            sizes_to_bounds(has_words * likeness.bands), buckets
        )
        yield block.drop_columns("text").append_column("buckets", bucket_lists)


def _verify_pairs(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        node_bags, pivot_bags = likeness.bags(block["text"]), likeness.bags(
            block["pivot_text"]
        )
        is_similar = [
            likeness.holds(node_bags.bag(row), pivot_bags.bag(row))
            for row in range(block.num_rows)
        ]
        yield block.select(["node", "pivot"]).rename_columns(
            ["source", "target"]
        ).filter(is_similar)


def _find_tile_edges(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return the edges of a spanning forest over the components linked by the tile's similar pairs."""
    components = tile["component"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    bags = likeness.bags(tile["text"].combine_chunks())
    is_candidate = (
        similarity_upper_bounds(bags, left, right, components)
        >= likeness.threshold - 1e-3
    )

    labels, edges = components.copy(), []
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        source = left[row]
        candidates = right[is_candidate[row]]
        for target in candidates[labels[candidates] != labels[source]]:
            if labels[target] != labels[source] and likeness.holds(
                bags.bag(source), bags.bag(target)
            ):
                labels[labels == labels[target]] = labels[source]
                edges.append((components[source], components[target]))
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"source": sources, "target": targets})
