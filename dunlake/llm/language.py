"""Word-based language identification with backoff to progressively shorter character n-grams.

A word found in any language profile is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its known 4-grams, backing off to 3-grams if it has none, and so on. A feature
missing from a language incurs a fixed penalty. This follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based
backoff method for language identification". Words are lowercased runs of letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_chunks,
    strings_from_bytes,
    lookup_indices,
    segment_sums,
    split_words,
    to_bytes,
)
from dunlake.operators.combine import broadcast_if_small, lookup
from dunlake.sources.scratch import Workspace, materialize_to_parquet

UNDETERMINED = "und"

# Maximum number of frequencies (features times languages) sent to the executors: 8 MB plus the feature strings.
MAX_FREQUENCIES = 2_000_000

# For larger profiles, texts are hash-partitioned into blocks of about this size, each joined to its own features.
_BLOCK_BYTES = 1 << 18

# Default frequency for a feature that is missing from a language's profile.
_UNSEEN_FEATURE_FREQUENCY = 1e-7

# Sentinel value of `n` for whole-word features in a profile.
_WORD_LEVEL = 0

_COUNT_SCHEMA = "lang string, n int, feature string, count long"
_PREDICTION_SCHEMA = "lang_pred string, score double"


def train_language_profiles(
    labelled_docs: DataFrame,
    longest_ngram: int = 4,
    min_share: float = 1e-6,
    longest_word: int = 100,
) -> DataFrame:
    """Build word and n-gram frequency profiles from all rows with non-null `text` and `lang`.

    The result can be persisted and has the columns `lang`, `n` (0 for words), `feature` and `share`, the feature's
    relative frequency within its language and `n`. Rows with no language or no letters are ignored. Rows are not
    deduplicated.

    Args:
        min_share: Minimum share a feature must reach in at least one language to be retained. Retained features
            keep their actual share in every language. Must exceed the 1e-7 default for unseen features.
        longest_word: Maximum length of a retained word, in bytes. Longer words, like rare ones, are scored by
            their n-grams.
    """
    if min_share <= _UNSEEN_FEATURE_FREQUENCY:
        raise ValueError(
            f"min_share must exceed {_UNSEEN_FEATURE_FREQUENCY}, or a known feature would count against its language."
        )

    def add_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _iter_language_chunks(
            batches, "feature", CHUNK_BYTES // longest_ngram
        ):
            yield _build_count_batch(
                lang, _WORD_LEVEL, words["feature"], words["count"].to_numpy()
            )
            for n in range(1, longest_ngram + 1):
                ngrams, word_idx = character_ngrams(words["feature"], n)
                encoded = ngrams.dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), words["count"].to_numpy()[word_idx]
                )
                yield _build_count_batch(lang, n, encoded.dictionary, counts)

    with Workspace(labelled_docs.sparkSession) as workspace:
        words = _sum_feature_counts(
            labelled_docs.select("lang", "text")
            .dropna()
            .mapInArrow(_count_words, _COUNT_SCHEMA)
        )
        counts = workspace.table(
            _sum_feature_counts(words.mapInArrow(add_ngrams, _COUNT_SCHEMA))
        )
        totals = workspace.table(
            counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
        )
        share = (F.col("count") / F.col("total")).alias("share")
        shares = counts.join(broadcast_if_small(totals), ["lang", "n"]).select(
            "lang", "n", "feature", share
        )
        has_valid_length = (F.col("n") != _WORD_LEVEL) | (
            F.octet_length("feature") <= longest_word
        )
        vocabulary = workspace.table(
            shares.filter(has_valid_length & (F.col("share") >= min_share)).select(
                "n", "feature"
            )
        )
        profiles = shares.join(broadcast_if_small(vocabulary), ["n", "feature"], "semi")
        return materialize_to_parquet(profiles.select(shares.columns))


def identify_languages(
    docs: DataFrame, profiles: DataFrame, max_frequencies: int = MAX_FREQUENCIES
) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns, predicted from each row's full `text` only.

    The score ranges from 0 to 1 and is the prediction confidence times the fraction of words with a known feature.
    Ties are broken by language sort order. Null texts and texts without letters get `und` with score 0, as do all
    texts if the profiles are empty. Profiles larger than `max_frequencies` are joined to the texts instead of being
    sent to every executor; the result is the same.
    """
    input_df = docs.drop("lang_pred", "score")
    df, prediction = _predict_language(input_df, profiles, max_frequencies)
    return df.select(
        input_df["*"],
        prediction["lang_pred"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def filter_by_language_score(
    docs: DataFrame,
    profiles: DataFrame,
    min_score: float = 0.5,
    max_frequencies: int = MAX_FREQUENCIES,
) -> DataFrame:
    """Return the unmodified rows that match a profiled language with a score of at least `min_score`.

    Empty profiles cannot distinguish languages, so in that case only texts without letters are dropped.
    """
    if profiles.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    df, prediction = _predict_language(docs, profiles, max_frequencies)
    return df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    ).select(docs["*"])


def character_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams and their source word indices. For n > 1, words are space-padded on both sides."""
    padded = (
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        if n > 1
        else words
    )
    data, _ = to_bytes(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_to_word = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    ngrams, word_idx = [], []
    # N-grams taken with stride n are contiguous, so they can be sliced directly from the same byte buffer.
    for start in range(min(n, len(char_offsets))):
        end_word_idx = char_to_word[start + n - 1 :: n]
        within_word = char_to_word[start::n][: len(end_word_idx)] == end_word_idx
        ngrams.append(
            strings_from_bytes(data, char_offsets[start::n]).filter(within_word)
        )
        word_idx.append(end_word_idx[within_word])
    return pa.concat_arrays(ngrams), np.concatenate(word_idx)


def _split_alphabetic_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def _iter_language_chunks(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["lang"], lang))], column, chunk_bytes
            ):
                yield lang.as_py(), chunk


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, chunk in _iter_language_chunks(batches, "text", CHUNK_BYTES):
        words = _split_alphabetic_words(chunk["text"])
        yield _build_count_batch(lang, _WORD_LEVEL, words.vocabulary, words.counts())


def _build_count_batch(
    lang: str, n: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.repeat(lang, len(features)),
        np.full(len(features), n, np.int32),
        features,
        counts.astype(np.int64),
    ]
    return pa.record_batch(columns, ["lang", "n", "feature", "count"])


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "n", "feature").agg(F.sum("count").alias("count"))


def _predict_language(
    docs: DataFrame, profiles: DataFrame, max_frequencies: int
) -> tuple[DataFrame, Column]:
    """Return `docs`, possibly with extra columns, and a (`lang_pred`, `score`) struct column to select from it."""
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    summary = profiles.agg(
        F.collect_set("lang"), F.collect_set("n"), F.count_distinct("n", "feature")
    )
    languages, levels, num_features = summary.first()
    if not languages:
        return docs, undetermined
    features = profiles.groupBy("n", "feature").agg(
        F.collect_list(F.struct("lang", "share")).alias("uses")
    )
    if num_features * len(languages) > max_frequencies:
        predictions = _predict_language_in_blocks(
            docs.select("text"), features, languages, levels
        )
        joined_df = docs.join(
            predictions, F.sha2(docs["text"], 256) == predictions["digest"], "left"
        )
        return joined_df, F.coalesce(predictions["guess"], undetermined)
    model = _BackoffModel(features.toArrow(), languages)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.identify(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return docs, predict_udf("text")


def _predict_language_in_blocks(
    texts: DataFrame, features: DataFrame, languages: list[str], levels: list[int]
) -> DataFrame:
    """Return the prediction (`guess`) for each distinct text, keyed by `digest`.

    Each block is scored with a model containing only the features that occur in that block.
    """

    def extract_features(block: pa.Table) -> pa.Table:
        words = _split_alphabetic_words(block["text"].combine_chunks()).vocabulary.cast(
            pa.string()
        )
        features_by_level = [
            words if n == _WORD_LEVEL else character_ngrams(words, n)[0].unique()
            for n in levels
        ]
        feature_levels = np.repeat(
            np.int32(levels),
            [len(level_features) for level_features in features_by_level],
        )
        block_ids = pa.repeat(block["block"][0], len(feature_levels))
        return pa.table(
            {
                "block": block_ids,
                "n": feature_levels,
                "feature": pa.concat_arrays(features_by_level),
            }
        )

    def predict_block(block: pa.Table, known_features: pa.Table) -> pa.Table:
        predictions = _BackoffModel(known_features, languages).identify(
            block["text"].combine_chunks()
        )
        return pa.table({"digest": block["digest"], "guess": predictions})

    with Workspace(texts.sparkSession) as workspace:
        distinct_texts = workspace.table(texts.dropna().distinct())
        num_blocks = (
            distinct_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // _BLOCK_BYTES + 1
        key_cols = {
            "block": F.pmod(F.xxhash64("text"), F.lit(num_blocks)),
            "digest": F.sha2("text", 256),
        }
        grouped_texts = distinct_texts.withColumns(key_cols).groupBy("block")
        block_features = grouped_texts.applyInArrow(
            extract_features, "block long, n int, feature string"
        )
        matched_features = workspace.table(
            lookup(block_features, features, ["n", "feature"], "inner")
        )
        cogrouped = grouped_texts.cogroup(matched_features.groupBy("block"))
        return materialize_to_parquet(
            cogrouped.applyInArrow(
                predict_block, f"digest string, guess struct<{_PREDICTION_SCHEMA}>"
            )
        )


class _BackoffModel:
    """Language classifier with one backoff level for words and one for each n-gram length.

    Each level stores its known features and their per-language log frequency relative to the unseen-feature penalty.
    """

    def __init__(self, features: pa.Table, languages: list[str]) -> None:
        self._languages = pa.array(sorted(languages), pa.string())
        self._levels = {}
        for n in sorted(
            features["n"].unique().to_pylist(), key=lambda n: (n != _WORD_LEVEL, -n)
        ):
            level_features = features.filter(pc.equal(features["n"], n))
            share_lists = level_features["uses"].combine_chunks()
            shares = share_lists.flatten()
            feature_idx = pc.list_parent_indices(share_lists).to_numpy()
            weights = np.zeros((len(self._languages), len(level_features)), np.float32)
            # Clamp the shares so that a very rare feature never scores lower than an unseen one.
            log_shares = np.log(
                np.maximum(shares.field("share").to_numpy(), _UNSEEN_FEATURE_FREQUENCY)
            )
            weights[
                lookup_indices(shares.field("lang"), self._languages), feature_idx
            ] = log_shares - math.log(_UNSEEN_FEATURE_FREQUENCY)
            self._levels[n] = level_features["feature"].combine_chunks(), weights

    def identify(self, texts: pa.Array) -> pa.StructArray:
        words = _split_alphabetic_words(texts)
        word_scores = self._word_evidence(words.vocabulary)
        totals = np.stack(
            [
                segment_sums(lang_scores.take(words.codes), words.offsets)
                for lang_scores in word_scores
            ]
        )
        lengths = np.maximum(np.diff(words.offsets), 1)
        coverage = (
            segment_sums(word_scores.any(axis=0).take(words.codes), words.offsets)
            / lengths
        )
        # Words in a text are highly correlated, so confidence grows only with the square root of the word count.
        confidence = 1 / np.exp((totals - totals.max(axis=0)) / np.sqrt(lengths)).sum(
            axis=0
        )

        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        language = pc.if_else(
            has_letter, self._languages.take(totals.argmax(axis=0)), UNDETERMINED
        )
        score = pc.if_else(has_letter, confidence * coverage, 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

    def _word_evidence(self, words: pa.Array) -> np.ndarray:
        """Score each word per language, using the first backoff level with a matching feature."""
        scores = np.zeros((len(self._languages), len(words)))
        pending = np.arange(len(words))
        for n, (known_features, weights) in self._levels.items():
            unscored = words.take(pending)
            features, word_idx = (
                (unscored, np.arange(len(unscored)))
                if n == _WORD_LEVEL
                else character_ngrams(unscored, n)
            )
            feature_idx = lookup_indices(features, known_features)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            num_matches = np.bincount(word_idx, minlength=len(pending))
            for lang_scores, lang_weights in zip(scores, weights):
                lang_scores[pending] = np.bincount(
                    word_idx, lang_weights.take(feature_idx), len(pending)
                ) / np.maximum(num_matches, 1)
            pending = pending[num_matches == 0]
        return scores
