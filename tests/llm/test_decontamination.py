from __future__ import annotations

import random

import pytest

from dunlake.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from dunlake.llm.queries import benchmark_leaks
from tests.llm.support import open_corpus_database, generate_words, table, word_ngrams
from tests.support import assert_rows_equal

# All benchmark items in this module are synthetic.
ITEMS_SCHEMA = "item_id long, text string"


def test_signature_length_guarantees_recall_for_short_items_and_is_bounded_for_long_items():
    assert [ContainmentConfig().signature_length(size) for size in (4, 9, 14, 29)] == [
        2,
        3,
        4,
        7,
    ]
    assert ContainmentConfig().signature_length(1 << 31) == 16


@pytest.mark.parametrize(("percent", "broadcast_values"), [(80, 10_000), (50, 0)])
def test_contained_items_match_brute_force(
    spark, spread_out, percent, broadcast_values
):
    rng = random.Random(8)
    items = [
        generate_words(seed, size)
        for seed, size in enumerate([*range(5, 40), 70, 200, 1004])
    ]
    docs = []
    for seed in range(100, 700):
        item, drop_fraction = rng.choice(items), rng.choice(
            [0, 0.1, 0.2, 0.21, 0.5, 0.7]
        )
        passage = item[int((len(item) - 4) * drop_fraction) :]
        middle = len(passage) // 2
        docs.append(
            [
                *generate_words(seed, 30),
                *passage[: middle + 4],
                "interrupted",
                *passage[middle:],
            ]
        )
    docs.append([*generate_words(99, 100_000), *items[3], *items[20]])

    item_ngram_sets = [word_ngrams(item, 5) for item in items]
    expected = [
        (doc_id, item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams))
        for doc_id, doc_ngrams in enumerate(word_ngrams(words, 5) for words in docs)
        for item_id, item_ngrams in enumerate(item_ngram_sets)
        if 100 * len(item_ngrams & doc_ngrams) >= percent * len(item_ngrams)
    ]
    input_dfs = table(spark, enumerate(map(" ".join, docs))), table(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    assert_rows_equal(
        find_contained_items(
            *input_dfs, ContainmentConfig(5, percent), broadcast_values
        ),
        expected,
    )


def test_finds_every_item_when_document_contains_entire_benchmark(spark):
    items = [" ".join(generate_words(seed, 30)) for seed in range(5000)]
    matches_df = find_contained_items(
        table(spark, [(1, "\n".join(items))]),
        table(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert_rows_equal(matches_df, [(1, item_id, 1.0) for item_id in range(len(items))])


@pytest.mark.parametrize("doc_id", [7, None])
def test_texts_with_same_doc_id_are_scored_independently(spark, doc_id):
    split_item = generate_words(1, 24)
    leaked_item = generate_words(2, 24)
    texts = [
        split_item[:14],
        split_item[10:],
        split_item[10:],
        leaked_item[:21],
        leaked_item[:22],
        leaked_item[:22],
    ]
    docs_df = table(spark, [(doc_id, " ".join(words)) for words in texts])
    items_df = table(
        spark, [(1, " ".join(split_item)), (2, " ".join(leaked_item))], ITEMS_SCHEMA
    )
    assert_rows_equal(find_contained_items(docs_df, items_df), [(doc_id, 2, 0.9)])


def test_handles_null_empty_duplicate_and_reformatted_rows(spark):
    question = "Which river flows through the old town?"
    items_df = table(
        spark,
        [(None, question), (2, question), (3, None), (4, ""), (5, "the old")],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "old the"),
        (3, "old the"),
        (4, "Which river flows through the valley?"),
    ]
    contaminated_rows = [
        (5, "Q: WHICH river,\nflows | through the old town"),
        (None, question),
        (6, "the old"),
        (6, "the old"),
    ]
    docs_df = table(spark, [*clean_rows, *contaminated_rows])
    expected_pairs = [(5, 2), (None, 2), (5, 5), (None, 5), (6, 5)]
    assert_rows_equal(
        find_contained_items(docs_df, items_df),
        [(*pair, 1.0) for pair in expected_pairs],
    )
    decontaminated_df = drop_contaminated(docs_df, items_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_short_items_require_full_word_sequence_match(spark):
    items = [generate_words(size, size) for size in range(1, 6)]
    docs = [["before", *item, "after"] for item in items] + [
        [*item[:-1], "other"] for item in items
    ]
    input_dfs = table(spark, enumerate(map(" ".join, docs))), table(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    assert_rows_equal(find_contained_items(*input_dfs), [(i, i, 1.0) for i in range(5)])


def test_finds_embedded_items_in_scripts_without_word_delimiters(spark):
    items = [
        "哪条河流经这座古老的城市中心",
        "どのルートが古い町を通りますか",
        "แม่น้ำสายใดไหลผ่านเมืองเก่า",
    ]
    docs = [
        f"请问{items[0][:-1]}呢",
        f"では{items[1]}と聞いた",
        f"ถามว่า{items[2]}ครับ",
        "这座古老的桥在城市中心",
    ]
    matches_df = find_contained_items(
        table(spark, enumerate(docs)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows_equal(matches_df, [(0, 0, 0.9), (1, 1, 1.0), (2, 2, 1.0)])


def test_empty_tables(spark):
    rows = [(1, "a b c d e f")]
    assert_rows_equal(
        flag_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA)),
        [(1, False, 0.0)],
    )
    assert (
        flag_contaminated(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )


def test_flags_verbatim_benchmark_leaks_in_corpus(spark, corpus):
    query = "SELECT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    verbatim_ids = {
        doc_id for (doc_id,) in open_corpus_database(corpus).sql(query).fetchall()
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, corpus).filter("contaminated").collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids - verbatim_ids) <= 2
