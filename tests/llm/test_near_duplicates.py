from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dunlake.crosscheck import read_sql
from dunlake.llm import near_duplicates
from dunlake.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    estimate_jaccard,
    expected_collisions,
)
from dunlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from dunlake.llm.queries import word_pair_duplicates
from tests.llm.support import open_corpus_database, generate_words, table, word_ngrams
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_clusters(rows, width):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    shingles = {
        doc_id: word_ngrams(words, min(width, len(words))) if words else set()
        for doc_id, words in words_by_doc.items()
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_label, max_label = sorted((component[left], component[right]))
            if min_label != max_label:
                component = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_loosely_connected_clusters_across_small_blocks_match_brute_force(
    spark, spread_out, width
):
    rng = random.Random(4)
    base_words = generate_words(0, 30 * width)
    chain_words = generate_words(1, 400)
    texts = [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 5)]
    for variant in range(400):
        edit_positions = set(rng.sample(range(len(base_words)), rng.randint(1, 5)))
        texts.append(
            " ".join(
                f"{word}{variant % 3}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    for seed in range(2, 60):
        words = generate_words(seed, width - 1 + 5 * (seed // 2))
        texts += [" ".join(words), " ".join(words[: -(seed // 2) - seed % 2])]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "a\xa0b",
        "a b",
    ]
    texts += [texts[100]] * 200
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    clusters_df = cluster_near_duplicates(
        table(spark, rows), SimilarityConfig(width), block_shingles=8000
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows, width))


def test_candidates_just_below_threshold_are_compared_in_bounded_blocks(
    spark, monkeypatch
):
    block_shingles = 6000

    class BoundedBlock(near_duplicates._Block):
        def links(self):
            if (self._sizes + BUCKETS).sum() > 5 * block_shingles:
                raise MemoryError(f"{len(self._sizes)} documents in one group")
            return super().links()

    monkeypatch.setattr(near_duplicates, "_Block", BoundedBlock)
    texts = [
        generate_words(0, 100) + generate_words(seed, 16) for seed in range(1, 301)
    ]
    rows = list(
        enumerate(map(" ".join, [*texts, *(words[:-2] for words in texts[:40])]))
    )
    assert_rows_equal(
        cluster_near_duplicates(table(spark, rows), block_shingles=block_shingles),
        brute_force_clusters(rows, 5),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long_doc = generate_words(0, 200_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs_df = table(
        spark,
        [
            *rows,
            (6, " ".join(long_doc)),
            (5, " ".join(long_doc[9000:])),
            (7, " ".join(long_doc[:100_000])),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "count"),
        [(doc_id, "extra") for doc_id in (1, None, 3, 4, 5, 7)],
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_corpus_clusters_match_reference_sql(spark, corpus):
    query = read_sql("llm/word_pair_duplicates")
    assert_matches_sql(
        word_pair_duplicates(spark, corpus), open_corpus_database(corpus), query
    )


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_estimates_and_register_match_rate_approximate_true_jaccard(size):
    docs = [generate_words(seed, size) for seed in range(200)]
    texts = [
        " ".join(part)
        for words in docs
        for part in (words[: size * 9 // 10], words[size // 10 :])
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    sketches = shingle_sets.sketches()
    sizes = shingle_sets.sizes()
    pair_starts = range(0, len(texts), 2)
    estimates = [
        estimate_jaccard(sketches[i], sizes[i], sketches[[i + 1]], sizes[[i + 1]])[0]
        for i in pair_starts
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 0.03
    assert np.mean(sketches[::2] == sketches[1::2]) == pytest.approx(0.8, abs=0.01)


def test_expected_collisions_match_observed_for_unrelated_texts():
    shingle_sets = ShingleSets.of(
        pa.array([" ".join(generate_words(seed, 4000)) for seed in range(150)]), 1
    )
    observed = np.mean(
        [
            (left == right).sum()
            for left, right in combinations(shingle_sets.sketches(), 2)
        ]
    )
    assert expected_collisions(4000, np.array([4000]))[0] == pytest.approx(
        observed, rel=0.15
    )
