"""Exact top-k vector search, pruned by segment statistics at several resolutions.

When two vectors are split into the same segments, their squared distance is at least the sum over the segments of

    length * ((mean - mean')^2 + (std - std')^2)

and finer segments give a tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding"). Since `2 <q, x> = |q|^2 + |x|^2 - distance^2`, this also gives an upper bound on the inner product. A
candidate is pruned at the first resolution at which it cannot beat the query's current k-th best score, and only
those that pass the finest resolution are scored. Pruning never changes the result.

Queries and candidates are hash-partitioned into blocks. Each task searches one candidate block with one query block
and returns up to k rows per query, so the cross join is never materialized and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dunlake.sources.scratch import materialize_to_parquet

Metric = Literal["inner_product", "euclidean"]

# Target number of vector components per query or candidate block (16 MB).
BLOCK_VALUES = 1 << 21

# Segment lengths, from coarse to fine.
SEGMENT_LENGTHS = (32, 8, 2)

# Maximum query and candidate batch sizes for computing bounds.
_QUERY_STEP, _CANDIDATE_STEP = 32, 4096

# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf),
        F.lit(False),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    metric: Metric = "inner_product",
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner product, or the
    negated squared distance. It is an exact bigint if both inputs hold integers. Ties go to the smaller `vec_id`.

    A row is dropped if its id or vector is null, a component is null or not finite, or the norm is so large that a
    score could overflow. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. A query returns fewer than `k` rows, possibly none, if there are not enough candidates.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean."
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = (
        materialize_to_parquet(_clean_vectors(df, value_type))
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    ]
    width = max(1, *(max_dim or 0 for _, max_dim in shapes))
    query_blocks, candidate_blocks = (
        max(1, math.ceil(count * width / block_values)) for count, _ in shapes
    )
    # Use idle cores by splitting the queries further, since smaller candidate blocks would weaken the pruning.
    query_blocks = max(
        query_blocks,
        queries.sparkSession.sparkContext.defaultParallelism // candidate_blocks,
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            _VectorBlock(query_table, width),
            _VectorBlock(candidate_table, width),
            k,
            metric,
            exclude_self,
        )

    query_groups = _replicate_to_block_pairs(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_groups = _replicate_to_block_pairs(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, f"query_id long, vec_id long, score {value_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled so that distances between results are lower bounds.

    The results have the same norms as the input vectors, so their inner products are upper bounds.
    """
    count, width = vectors.shape
    padded = np.pad(vectors, ((0, 0), (0, -width % length)))
    segments = (
        padded.reshape(count, math.ceil(width / length), length)
        .transpose(2, 0, 1)
        .astype(float, order="C")
    )
    return np.hstack([segments.mean(axis=0), segments.std(axis=0)]) * math.sqrt(length)


def _clean_vectors(df: DataFrame, value_type: str) -> DataFrame:
    vector = F.col("embedding")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = df.filter(
        F.col("vec_id").isNotNull()
        & (squared_norm < (2.0**60 if value_type == "long" else 1e300))
    )
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector.cast(f"array<{value_type}>")).alias("embedding"))


def _replicate_to_block_pairs(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash-partition rows into blocks, replicate them to every block of the other side, and group by block pair."""
    partitioned = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    replicated = partitioned.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )
    return replicated.groupBy("query_block", "candidate_block")


class _VectorBlock:
    """A block of vectors sorted by id, with their segment statistics at every resolution."""

    def __init__(self, table: pa.Table, width: int) -> None:
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["embedding"]).to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.values = np.zeros((len(table), width), values.dtype)
        self.values[
            np.arange(width)
            < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
        ] = values
        self.squares = np.einsum("ij,ij->i", self.values, self.values)
        self.levels = [
            segment_statistics(self.values, length) for length in SEGMENT_LENGTHS
        ]


def _search_block(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    k: int,
    metric: Metric,
    exclude_self: bool,
) -> pa.Table:
    empty_indices = np.empty(0, np.intp)
    empty_scores = np.empty(0, candidates.values.dtype)
    top_indices = [empty_indices] * len(queries.ids)
    top_scores = [empty_scores] * len(queries.ids)
    thresholds = np.full(len(queries.ids), -np.inf)

    # Batches start small and grow, so that most candidates are checked against an already high score threshold.
    for candidate_batch in _iter_growing_ranges(
        len(candidates.ids), 16 * k, _CANDIDATE_STEP
    ):
        for query_batch in _iter_growing_ranges(
            len(queries.ids), _QUERY_STEP, _QUERY_STEP
        ):
            for query, unpruned in _prune_candidates(
                queries,
                query_batch,
                candidates,
                candidate_batch,
                thresholds[query_batch],
                metric,
            ):
                if exclude_self:
                    unpruned = unpruned[candidates.ids[unpruned] != queries.ids[query]]
                exact_scores = np.einsum(
                    "ij,j->i",
                    candidates.values.take(unpruned, axis=0),
                    queries.values[query],
                )
                if metric == "euclidean":
                    exact_scores = (
                        2 * exact_scores
                        - queries.squares[query]
                        - candidates.squares[unpruned]
                    )
                meets_threshold = exact_scores >= thresholds[query]
                merged_scores = np.concatenate(
                    [top_scores[query], exact_scores[meets_threshold]]
                )
                best = np.argsort(-merged_scores, stable=True)[:k]
                top_indices[query], top_scores[query] = (
                    np.concatenate([top_indices[query], unpruned[meets_threshold]])[
                        best
                    ],
                    merged_scores[best],
                )
                if len(best) == k:
                    thresholds[query] = top_scores[query][-1]

    return pa.table(
        {
            "query_id": np.repeat(
                queries.ids, [len(indices) for indices in top_indices]
            ),
            "vec_id": candidates.ids[np.concatenate([empty_indices, *top_indices])],
            "score": np.concatenate([empty_scores, *top_scores]),
        }
    )


def _prune_candidates(
    queries: _VectorBlock,
    query_batch: np.ndarray,
    candidates: _VectorBlock,
    candidate_batch: np.ndarray,
    thresholds: np.ndarray,
    metric: Metric,
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each query index with the candidate indices that pass every bound, omitting queries that have none."""
    squared_norms = queries.squares[query_batch, None].astype(
        float
    ) + candidates.squares[candidate_batch].astype(float)
    min_products = (
        (thresholds[:, None] + squared_norms) / 2
        if metric == "euclidean"
        else thresholds[:, None]
    )
    cutoffs = min_products - _BOUND_TOLERANCE * squared_norms
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        mask = (
            query_stats[query_batch] @ candidate_stats.take(candidate_batch, axis=0).T
            >= cutoffs
        )
        row_mask = mask.any(axis=1)
        col_mask = mask.any(axis=0)
        if not (row_mask.all() and col_mask.all()):
            query_batch, candidate_batch = (
                query_batch[row_mask],
                candidate_batch[col_mask],
            )
            mask, cutoffs = mask[row_mask].compress(col_mask, axis=1), cutoffs[
                row_mask
            ].compress(col_mask, axis=1)
    return (
        (query, candidate_batch.compress(row)) for query, row in zip(query_batch, mask)
    )


def _iter_growing_ranges(
    count: int, initial_size: int, max_size: int
) -> Iterator[np.ndarray]:
    start, size = 0, min(initial_size, max_size)
    while start < count:
        yield np.arange(start, min(start + size, count))
        start = start + size
        size = min(4 * size, max_size)
