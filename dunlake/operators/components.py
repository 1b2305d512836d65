"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations scales with the logarithm of the path length. Each step is a per-node
min aggregation and a lookup join, so neither collects a node's neighbours in a single task.

Throughout, an edge points from a `node` to a smaller `parent`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlake.operators.combine import lookup
from dunlake.sources.scratch import Workspace, materialize_to_parquet

# Number of edges that one task merges in memory (16 MB).
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node ID it is connected to.

    `edges` must have two bigint columns. The smallest node of each component has no row in the output.
    """
    src, dst = map(F.col, edges.columns)
    directed_edges = (
        edges.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "parent")
    )
    with Workspace(edges.sparkSession) as workspace:
        current_edges = workspace.table(directed_edges.distinct())
        num_partitions = math.ceil(current_edges.count() / edges_per_task)
        if num_partitions <= 1:
            return materialize_to_parquet(
                _merge_within_partitions(current_edges.coalesce(1)).toDF(
                    "node", "component"
                )
            )

        merged_edges = _merge_within_partitions(
            current_edges.repartitionByRange(num_partitions, "node", "parent")
        )
        current_edges = workspace.table(merged_edges, superseding=current_edges)
        while not _is_star_forest(current_edges):
            current_edges = workspace.table(
                _small_star(_large_star(current_edges)), superseding=current_edges
            )
        return materialize_to_parquet(
            current_edges.groupBy("node").agg(F.min("parent").alias("component"))
        )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent."""
    joined_df = lookup(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup(edges, _min_parents(edges), "node")
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is a root."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    return (
        with_self_loops.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Collapse each partition-local component into a star. Like a combiner, this is only an optimisation to save iterations."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        node_ids, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(node_ids))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        has_parent = node_ids[root] != node_ids
        yield pa.record_batch(
            {"node": node_ids[has_parent], "parent": node_ids[root][has_parent]}
        )

    return edges.mapInArrow(union_find, "node long, parent long")
