from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from dunlake.llm.batches import split_words
from dunlake.llm.lexicon import word_counts, hash_words
from dunlake.llm.pseudo_likelihood import score_documents, train_masked_model
from dunlake.llm.queries import document_likelihoods
from dunlake.llm.window_network import Architecture, WindowNetwork
from tests.llm.support import open_corpus_database, generate_words, table

SMALL_ARCHITECTURE = Architecture(vocabulary=64, classes=4, batch=128)


def generate_counting_sequence(seed):
    """Generate a synthetic sequence in which each word is determined by either neighbour."""
    start = random.Random(seed).randrange(40)
    return [f"n{(start + step) % 40}" for step in range(30)]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        table(
            spark,
            [
                (seed, " ".join(generate_counting_sequence(seed)))
                for seed in range(4000)
            ],
        ),
        SMALL_ARCHITECTURE,
    )


@pytest.fixture
def network():
    untrained = WindowNetwork.from_counts(np.arange(20, 0, -1) ** 3, SMALL_ARCHITECTURE)
    return replace(
        untrained,
        weights=np.random.default_rng(9).normal(0, 0.5, len(untrained.weights)),
    )


def test_token_probabilities_sum_to_one_for_a_given_context(network):
    assert np.exp(
        network.evaluate(np.tile([3, 20, 0, 7], (20, 1)), np.arange(20))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    contexts = np.random.default_rng(10).integers(0, 21, (40, 4))
    targets = np.arange(40) // 2
    gradient = np.zeros_like(network.weights)
    loss = -network.evaluate(contexts, targets, gradient).sum()
    perturbed_networks = [
        replace(network, weights=network.weights + 1e-6 * direction)
        for direction in np.eye(len(gradient))
    ]
    numerical_gradient = [
        (-perturbed.evaluate(contexts, targets).sum() - loss) / 1e-6
        for perturbed in perturbed_networks
    ]
    assert numerical_gradient == pytest.approx(gradient, abs=1e-4)


def test_context_is_bidirectional_and_does_not_cross_document_boundaries(model):
    def score_middle_token(*texts):
        return model.log_probabilities(split_words(pa.array(texts)))[0][2]

    assert score_middle_token("n1 n2 n3 n4 n5") > max(
        score_middle_token("n20 n21 n3 n4 n5"), score_middle_token("n1 n2 n3 n20 n21")
    )
    assert score_middle_token("n1 n2", "n3", "n4 n5") == pytest.approx(
        score_middle_token("n9 n9", "n3", "n9 n9"), abs=1e-5
    )


def test_unseen_ordered_text_has_much_lower_perplexity_than_shuffled(spark, model):
    texts = [
        " ".join(generate_counting_sequence(-1)),
        " ".join(random.Random(0).sample(generate_counting_sequence(-1), 30)),
        "qzx#1 vvk@2",
    ]
    ordered, shuffled, gibberish = sorted(
        score_documents(table(spark, enumerate(texts)), model).collect()
    )
    assert ordered.perplexity < 2 and 30 < shuffled.perplexity < gibberish.perplexity
    token_log_probs, _ = model.log_probabilities(split_words(pa.array(texts[:1])))
    assert ordered.log_likelihood == pytest.approx(token_log_probs.sum(), abs=1e-3)


def test_handles_null_blank_duplicate_and_very_long_rows(spark, model):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "n1"),
        (None, "n1"),
        (3, "n1 n2 " * 400_000 + "é" * 100_000),
    ]
    scored = (
        score_documents(table(spark, rows), model)
        .orderBy("n_tokens", "doc_id")
        .collect()
    )
    assert list(map(tuple, scored[:2])) == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert scored[2] == scored[3]
    assert scored[4].n_tokens == 800_001 and math.isfinite(scored[4].perplexity)


@pytest.mark.parametrize("partitions", [1, 7])
def test_duplicate_texts_do_not_count_as_distinct_word_contexts(spark, partitions):
    texts = [
        "qz vk the",
        "qz vk the",
        None,
        "a the a",
        "",
        "qz vk the",
        "cat",
        "the cat",
    ]
    counts_df = word_counts(
        table(spark, enumerate(texts)).repartitionByRange(partitions, "doc_id")
    )
    expected = {
        ("qz", 3, False),
        ("vk", 3, False),
        ("the", 5, True),
        ("a", 2, True),
        ("cat", 2, True),
    }
    assert set(map(tuple, counts_df.collect())) == expected


def test_rare_word_probabilities_match_counts_with_in_memory_or_joined_lexicon(spark):
    rare_words = [
        word for i, word in enumerate(generate_words(1, 300)) for _ in range(1 + i % 9)
    ] + ["é" * 80] * 90
    random.Random(2).shuffle(rare_words)
    unique_bigrams = [f"{i} {word}" for i, word in enumerate(rare_words)]
    texts = [
        " ".join(generate_counting_sequence(seed) + unique_bigrams[seed::100])
        for seed in range(100)
    ]
    docs_df = table(spark, [*enumerate(texts), (100, None)])
    in_memory_model, joined_model = (
        train_masked_model(docs_df, SMALL_ARCHITECTURE, rounds=[1], held_words=limit)
        for limit in (1000, 100)
    )

    vocabulary = set(in_memory_model.vocabulary.to_pylist())
    oov_counts = Counter(
        word for text in texts for word in text.split() if word not in vocabulary
    )
    oov_words = pa.array(list(oov_counts))
    lexicon = in_memory_model.lexicon
    spelling_probs = np.exp(lexicon.spelling.log_probabilities(oov_words))
    count_probs = spelling_probs * np.expm1(
        np.nan_to_num(lexicon.held_gains(hash_words(oov_words))).astype(float)
    )
    assert count_probs == pytest.approx(
        [(count - 1) / (oov_counts.total() + 1) for count in oov_counts.values()],
        rel=1e-4,
    )
    assert count_probs.sum() + math.exp(lexicon.spelling.novelty) == pytest.approx(
        1, abs=1e-5
    )

    assert 0 < len(joined_model.lexicon.keys) <= 100 < len(lexicon.keys)
    duplicated_df = docs_df.union(docs_df)
    in_memory_rows, joined_rows = (
        sorted(score_documents(duplicated_df, model).collect())
        for model in (in_memory_model, joined_model)
    )
    assert [row[:2] for row in joined_rows] == [
        row[:2] for row in in_memory_rows
    ] and len(joined_rows) == 202
    assert [row.log_likelihood for row in joined_rows] == pytest.approx(
        [row.log_likelihood for row in in_memory_rows]
    )


def test_model_trained_on_empty_table_assigns_uniform_byte_probabilities(spark):
    empty_model = train_masked_model(table(spark, []), rounds=[1])
    assert score_documents(
        table(spark, [(1, "abc")]), empty_model
    ).first().perplexity == pytest.approx(256**4)
    assert score_documents(table(spark, []), empty_model).collect() == []


def test_low_quality_documents_are_perplexity_outliers(spark, corpus):
    quality = dict(
        open_corpus_database(corpus)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    log_perplexity = {
        row.doc_id: math.log(row.perplexity)
        for row in document_likelihoods(spark, corpus).collect()
    }
    median = np.median(list(log_perplexity.values()))
    low_quality_deviations, high_quality_deviations = (
        np.array(
            [log_perplexity[doc_id] for doc_id in quality if quality[doc_id] == label]
        )
        - median
        for label in (0, 1)
    )
    assert (
        np.mean(abs(low_quality_deviations[:, None]) > abs(high_quality_deviations))
        > 0.85
    )
