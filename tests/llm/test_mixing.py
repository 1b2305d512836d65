from __future__ import annotations

import random
from collections import Counter

import pytest

from dunlake.llm import mixing
from dunlake.llm.mixing import document_sizes, mix_sources
from dunlake.llm.queries import weighted_mix
from dunlake.sources.records import from_records
from tests.llm.support import assert_no_python_or_cross_join, table
from tests.support import assert_rows_equal, final_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def test_every_source_meets_its_target_regardless_of_partitioning(spark, spread_out):
    rng = random.Random(11)
    sources = ["hot"] * 5 + ["B", "a", "é", "😀", "\uffff", None]
    rows = [
        (doc_id, "w\t" * rng.randrange(400), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [
        (600, None, "blank"),
        (601, "a\xa0b", "tiny"),
        (602, "w " * 100_000, "a"),
        (None, "w w", "a"),
        rows[0],
    ]
    allocation_df = weighted_mix(table(spark, rows, DOCUMENTS_SCHEMA)).taken()
    result = allocation_df.collect()

    sizes, totals = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = compute_expected_targets(sizes)
    for row in result:
        totals[row.source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.size * (row.target >= row.source_size) <= row.taken <= 2 * row.size
    assert len(result) == len(rows)
    assert all(
        abs(totals[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert_rows_equal(
        weighted_mix(table(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(3)).taken(),
        result,
    )
    assert_no_python_or_cross_join(allocation_df)


def test_mix_is_unchanged_when_source_count_exceeds_max_group_rows(
    spark, spread_out, monkeypatch
):
    rows = [
        (doc_id, "w " * (doc_id % 97), f"site{doc_id % 150}" if doc_id % 9 else None)
        for doc_id in range(600)
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    single_task_mix = weighted_mix(docs_df)
    monkeypatch.setattr(mixing, "MAX_GROUP_ROWS", 10)
    partitioned_mix = weighted_mix(docs_df)
    assert_rows_equal(partitioned_mix.targets, single_task_mix.targets)
    assert_rows_equal(partitioned_mix.pieces, single_task_mix.pieces)


def test_blocks_have_equal_size_and_every_schedule_window_matches_weights(
    spark, spread_out
):
    weights = {"a": 5.0, "b": 2.0, "c": 1.0}
    docs_df = table(
        spark,
        [(doc_id, "w " * 40, "abcd"[doc_id % 4]) for doc_id in range(1600)],
        DOCUMENTS_SCHEMA,
    )
    weights_df = from_records(spark, weights.items(), "source string, weight double")
    mix = mix_sources(document_sizes(docs_df), weights_df, budget=0.5, block_words=25)
    segments = mix.pieces.orderBy("slot", "place").collect()

    words_per_block = Counter()
    for segment in segments:
        assert (
            segment.place == words_per_block[segment.slot, segment.source]
            and segment.first_word + segment.n_words <= 40
        )
        words_per_block[segment.slot, segment.source] += segment.n_words
    assert set(words_per_block.values()) == {25}
    schedule = [source for _, source in words_per_block]
    assert Counter(schedule) == {"a": 800, "b": 320, "c": 160}
    for start in range(len(schedule) - 80):
        assert all(
            abs(schedule[start : start + 80].count(source) - 10 * weights[source]) <= 3
            for source in weights
        )
    doc_order = [segment.doc_id for segment in segments if segment.source == "b"]
    assert doc_order != sorted(doc_order)

    resampled_df = mix.whole_documents(docs_df)
    assert resampled_df.dtypes == docs_df.dtypes
    assert "hashpartitioning" not in final_plan(resampled_df)
    assert_rows_equal(
        resampled_df.select("doc_id"),
        [(segment.doc_id,) for segment in segments if segment.first_word == 0],
    )
