from __future__ import annotations

import math

import numpy as np
import pytest

from dunlake.crosscheck import read_sql
from dunlake.llm.queries import nearest_embeddings
from dunlake.llm.search import SEGMENT_LENGTHS, segment_statistics, top_k
from tests.llm.support import open_corpus_database, table
from tests.support import assert_matches_sql, assert_rows_equal


def test_lower_bounds_never_exceed_distance_and_tighten_with_finer_segments():
    left, right = np.random.default_rng(5).normal(size=(2, 500, 70))
    lower_bounds = [
        ((segment_statistics(left, n) - segment_statistics(right, n)) ** 2).sum(axis=1)
        for n in SEGMENT_LENGTHS
    ]
    assert (
        np.diff([*lower_bounds, ((left - right) ** 2).sum(axis=1)], axis=0) > -1e-9
    ).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_many_blocks_and_ties(spark, spread_out, metric):
    vectors = np.random.default_rng(6).integers(-1, 2, (1500, 21)).cumsum(axis=1)
    vectors[::3] = vectors[0]
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<int>"
    )
    expected = []
    for query_id in range(0, 1500, 20):
        query_vector = vectors[query_id]
        scores = (
            vectors @ query_vector
            if metric == "inner_product"
            else -((vectors - query_vector) ** 2).sum(axis=1)
        )
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, stable=True).tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    assert_rows_equal(
        top_k(
            vectors_df.filter("vec_id % 20 = 0"),
            vectors_df,
            5,
            metric,
            block_values=10_000,
        ),
        expected,
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [math.inf]),
        (8, [1e200]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, []),
        (3, [0.5, 0.5, 7.0]),
        (3, [9.0, 9.0]),
    ]
    vectors_df = table(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<double>"
    )
    assert_rows_equal(
        top_k(vectors_df.filter("vec_id IN (0, 5)"), vectors_df),
        [(0, 1, 1, 3.0), (0, 2, 3, 1.5), (0, 3, 2, 0.0)],
    )
    assert top_k(vectors_df, vectors_df.limit(0)).collect() == []


def test_corpus_nearest_neighbours_match_reference_sql(spark, corpus):
    assert_matches_sql(
        nearest_embeddings(spark, corpus),
        open_corpus_database(corpus),
        read_sql("llm/nearest_embeddings"),
    )
