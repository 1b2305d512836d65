from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dunlake.llm.language import (
    character_ngrams,
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from dunlake.llm.queries import document_languages
from tests.llm.support import open_corpus_database, table

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        ("en", "The thing, the king: walking niño"),
        ("es", "año niña señor piña pequeño"),
    ]
    return train_language_profiles(
        table(
            spark, [*rows, ("es", None), (None, "zz"), ("xx", "123")], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize("n", [1, 2, 3, 4])
@pytest.mark.parametrize("words", [["a", "niño", "漢字", "walking"], ["a"], []])
def test_ngrams_do_not_cross_word_boundaries(words, n):
    ngrams, word_indices = character_ngrams(pa.array(words, pa.string()), n)
    padded = [word if n == 1 else f" {word} " for word in words]
    expected = [
        (word_index, word[i : i + n])
        for word_index, word in enumerate(padded)
        for i in range(len(word) - n + 1)
    ]
    assert sorted(zip(word_indices.tolist(), ngrams.to_pylist())) == sorted(expected)


def test_profiles_contain_relative_frequencies(profiles):
    frequencies = {
        (row.lang, row.n, row.feature): row.share for row in profiles.collect()
    }
    assert frequencies["en", 0, "the"] == pytest.approx(2 / 6)
    assert frequencies["es", 1, "ñ"] == pytest.approx(5 / 23)
    assert {lang for lang, _, _ in frequencies} == {"en", "es"}


def test_words_pruned_as_rare_or_long_still_contribute_ngrams(spark):
    labelled_df = table(
        spark,
        [("en", "the the the the walking walking walking walking he"), ("es", "año")],
        LABELLED_SCHEMA,
    )
    pruned_df = train_language_profiles(
        labelled_df, longest_ngram=1, min_share=0.115, longest_word=4
    )
    frequencies = {
        (row.n, row.feature): row.share
        for row in pruned_df.filter("lang = 'en'").collect()
    }
    assert frequencies == pytest.approx(
        {(0, "the"): 4 / 9, (1, "h"): 5 / 42, (1, "e"): 5 / 42, (1, "a"): 4 / 42}
    )
    with pytest.raises(ValueError, match="min_share"):
        train_language_profiles(labelled_df, min_share=0)


def test_word_above_min_share_in_one_language_keeps_its_frequency_in_all(spark):
    rows = [("en", "the " * 1_099_999 + "taco"), ("es", "año " * 899_999 + "taco")]
    profiles_df = train_language_profiles(table(spark, rows, LABELLED_SCHEMA))
    frequencies = {
        row.lang: row.share
        for row in profiles_df.filter("n = 0 AND feature = 'taco'").collect()
    }
    assert frequencies == pytest.approx({"en": 1 / 1_100_000, "es": 1 / 900_000})
    assert identify_languages(
        table(spark, [(1, "taco")]), profiles_df
    ).first().score == pytest.approx(0.55, rel=1e-4)


def test_very_rare_feature_scores_the_same_as_missing_feature(spark):
    rows = [("en", 0, "the", 0.5), ("es", 0, "taco", 1e-6)]
    schema = "lang string, n int, feature string, share double"
    missing_score, rare_score = (
        identify_languages(
            table(spark, [(1, "taco")]), table(spark, rows + extra_rows, schema)
        )
        .first()
        .score
        for extra_rows in ([], [("en", 0, "taco", 1e-9)])
    )
    assert rare_score == pytest.approx(missing_score)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(
    spark, profiles
):
    expected = {
        "NIÑO": "en",
        "singing": "en",
        "señora": "es",
        "xñx": "es",
        "año " * 300_000 + "the": "es",
    }
    expected |= {None: "und", "": "und", "12 + 3": "und", "\u0301": "und", "漢字": "en"}
    docs_df = table(spark, [(None, text) for text in expected])
    rows = identify_languages(docs_df, profiles).collect()
    assert {row.text: row.lang_pred for row in rows} == expected
    scores = {row.text: row.score for row in rows}
    assert scores.pop("xñx") == pytest.approx((5 / 23) / (5 / 23 + 1 / 26), rel=1e-4)
    assert scores.pop("漢字") == 0
    assert all(
        score == 0 if expected[text] == "und" else 0.9 < score <= 1
        for text, score in scores.items()
    )

    filtered_df = filter_by_language_score(docs_df, profiles)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.text for row in filtered_df.collect()} == set(list(expected)[:5])


def test_joined_profiles_match_broadcast_profiles(spark, spread_out, corpus):
    samples = (
        open_corpus_database(corpus)
        .sql("SELECT lang, text FROM documents ORDER BY doc_id")
        .fetchall()
    )
    profiles_df = train_language_profiles(table(spark, samples[:20], LABELLED_SCHEMA))
    texts = [
        *(text for _, text in samples),
        None,
        "",
        "12 + 3",
        "漢字",
        "漢字",
        "año " * 300_000,
    ]
    docs_df = table(spark, enumerate(texts)).withColumns(
        {"digest": F.lit(1), "guess": F.lit(2)}
    )

    broadcast_rows, joined_rows = (
        sorted(identify_languages(docs_df, profiles_df, limit).collect())
        for limit in (10_000_000, 0)
    )
    assert [row[:-1] for row in joined_rows] == [row[:-1] for row in broadcast_rows]
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in broadcast_rows]
    )


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], []), (["7", None], []), (["漢字", "king", "king"], ["king"] * 2)],
)
def test_joined_profiles_handle_texts_without_known_features(
    spark, profiles, texts, kept
):
    docs_df = table(spark, enumerate(texts))
    filtered_df = filter_by_language_score(docs_df, profiles, max_frequencies=0)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.text for row in filtered_df.collect()] == kept


def test_empty_profiles_predict_undetermined_language(spark):
    profiles_df = train_language_profiles(table(spark, [], LABELLED_SCHEMA))
    docs_df = table(spark, [(1, "word"), (2, "7")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, profiles_df).collect()
    } == {("und", 0.0)}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, profiles_df).collect()
    ] == [1]


def test_held_out_accuracy(spark, corpus):
    true_labels = dict(
        open_corpus_database(corpus)
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    held_out = document_languages(spark, corpus).filter("held_out").collect()
    assert 200 < len(held_out) < 300
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        / len(held_out)
        > 0.98
    )
