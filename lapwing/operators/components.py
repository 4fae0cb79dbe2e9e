"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from lapwing.functions.columns import alias_columns
from lapwing.operators.skew import join_lookup
from lapwing.sources.scratch import materialize


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` ID that two nodes share if and only if `edges` connects them.

    `node_col` names a bigint ID column, referenced by `source` and `target` in `edges`.

    Each iteration merges every node into the lowest-ranked node it is known to be connected to.
    Ranks are randomised per iteration, so each one removes at least a quarter of the nodes on
    average for any graph. Even a single long chain converges in O(log n) iterations.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    for iteration in count():
        if edges.isEmpty():
            break
        mapping = materialize(_find_representatives(edges, iteration))
        edges = _deduplicate_edges(
            _map_to_representatives(
                _map_to_representatives(edges, "source", mapping), "target", mapping
            )
        )
        mappings.append(mapping)

    # Compose the mappings in reverse order, since the last one is the smallest.
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = _map_to_representatives(mappings[-1], "leader", last_mapping)
    labelled_df = nodes.withColumn("component", col(node_col))
    return (
        _map_to_representatives(labelled_df, "component", mappings[0])
        if mappings
        else labelled_df
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(
        source=least("source", "target"), target=greatest("source", "target")
    )
    return materialize(edges.where("source != target").select(*endpoints).distinct())


def _map_to_representatives(
    df: DataFrame, node_col: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    lookup_df = mapping.selectExpr(f"node AS {node_col}", "leader AS _leader")
    joined_df = join_lookup(df, lookup_df, [node_col], "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def _find_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a `leader`: the lowest-ranked node connected to it in any edge batch."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_batch_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([batch["source"], batch["target"]])
            ranks = np.concatenate([batch["source_rank"], batch["target_rank"]])
            ranked_nodes, indices = np.unique(
                np.column_stack([ranks, endpoints]), axis=0, return_inverse=True
            )
            sources, targets = indices.reshape(2, -1)
            parent = np.arange(len(ranked_nodes))
            while (parent[sources] != parent[targets]).any():
                pairs = np.stack([parent[sources], parent[targets]])
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": ranked_nodes[:, 1], "leader": ranked_nodes[parent, 1]}
            )

    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    return (
        edges.withColumns(
            {"source_rank": hash_rank("source"), "target_rank": hash_rank("target")}
        )
        .mapInArrow(find_batch_representatives, "node bigint, leader bigint")
        .groupBy("node")
        .agg(min_by("leader", hash_rank("leader")).alias("leader"))
    )
