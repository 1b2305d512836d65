"""Probability estimates for rare words outside a neural model's vocabulary, based on corpus-wide counts.

Uses absolute discounting: each rare word's count is reduced by one, and the freed probability mass is redistributed
over all possible spellings:

    P(word | rare) = (count - 1 + (distinct words + 1) * P(spelling)) / (occurrences + 1)

A word that always has the same predecessor is counted once, so it scores the same as an unseen word. This prevents
duplicated documents from inflating the probability of gibberish. Every other word has a gain: the log ratio of its
probability to its spelling-only probability.

The number of gains grows with the corpus. Tasks keep the gains of the most frequent words in memory, and the
remainder are written to a lookup table to be joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.batches import iter_chunks, segment_sums, split_words, to_bytes
from dunlake.sources.scratch import Workspace, new_scratch_path

# Maximum number of word gains (12 bytes each) sent to the executors.
MAX_IN_MEMORY_WORDS = 2_000_000

# Sentinels used instead of a predecessor's 31-bit hash: start of text, and multiple distinct predecessors.
_START_OF_TEXT, _SEVERAL = -1, -2


@dataclass(frozen=True)
class SpellingModel:
    """A byte bigram model of word spellings.

    Attributes:
        byte_pairs: Log probability of each byte given the previous byte.
        novelty: Log of the rare-word probability mass assigned to this model.
    """

    byte_pairs: np.ndarray
    novelty: float

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        bigrams, offsets = _byte_bigrams(words)
        return self.novelty + segment_sums(self.byte_pairs.take(bigrams), offsets)


@dataclass(frozen=True)
class Lexicon:
    """The spelling model and gains for the rare words of a corpus.

    Attributes:
        keys: Ascending `hash_words` hashes of the words whose `gains` are kept in memory.
        rest: Path to a Parquet table with the `key` and `gain` of all remaining words that have a gain.
    """

    spelling: SpellingModel
    keys: np.ndarray
    gains: np.ndarray
    rest: str

    def held_gains(self, keys: np.ndarray) -> np.ndarray:
        """Look up the gain for each word hash, returning NaN if it is not in memory."""
        if not self.keys.size:
            return np.full(len(keys), np.nan)
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            self.keys.take(indices, mode="clip") == keys,
            self.gains.take(indices, mode="clip"),
            np.nan,
        )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct `word` in `text`, its `count`, and whether it has multiple predecessors (`varied`)."""
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long, before int"
    )
    has_varied_context = (F.min("before") < F.max("before")) | (
        F.min("before") == _SEVERAL
    )
    return partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), has_varied_context.alias("varied")
    )


def train_lexicon(
    counts: DataFrame, is_rare: Column, max_in_memory_words: int = MAX_IN_MEMORY_WORDS
) -> Lexicon:
    """Train a lexicon from the materialized output of `word_counts`.

    The spelling model is trained on all distinct words, each counted once.
    """
    rare_words = counts.filter(is_rare)
    num_distinct, occurrences = rare_words.agg(
        F.count("*"), F.sum(F.when(F.col("varied"), F.col("count")).otherwise(1))
    ).first()
    spelling_model = SpellingModel(
        _bigram_log_probabilities(counts),
        math.log((num_distinct + 1) / ((occurrences or 0) + 1)),
    )

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "word"):
            log_freqs = np.log((chunk["count"].to_numpy() - 1) / (occurrences + 1))
            gains = np.logaddexp(
                0, log_freqs - spelling_model.log_probabilities(chunk["word"])
            ).astype(np.float32)
            yield pa.record_batch(
                {
                    "key": hash_words(chunk["word"]),
                    "gain": gains,
                    "count": chunk["count"],
                }
            )

    spark = counts.sparkSession
    with Workspace(spark) as workspace:
        gains = workspace.table(
            rare_words.filter("varied").mapInArrow(
                compute_gains, "key long, gain float, count long"
            )
        )
        is_top_word = _top_words_filter(gains, max_in_memory_words)
        overflow_path = new_scratch_path(spark, "lexicon")
        gains.filter(~is_top_word).select("key", "gain").write.parquet(overflow_path)
        top_words = (
            gains.filter(is_top_word).select("key", "gain").toArrow().sort_by("key")
        )
    return Lexicon(
        spelling_model,
        top_words["key"].to_numpy(),
        top_words["gain"].to_numpy(),
        overflow_path,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    ).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        hashes = (hash_words(words.vocabulary) & 0x7FFFFFFF).astype(np.int32)
        prev_hashes = np.insert(hashes.take(words.codes), 0, _START_OF_TEXT)
        prev_hashes[words.offsets] = _START_OF_TEXT
        predecessors = np.empty_like(hashes)
        predecessors[words.codes] = prev_hashes[:-1]
        predecessors[
            words.codes[predecessors.take(words.codes) != prev_hashes[:-1]]
        ] = _SEVERAL
        yield pa.record_batch(
            {"word": words.vocabulary, "count": words.counts(), "before": predecessors}
        )


def _top_words_filter(words: DataFrame, max_words: int) -> Column:
    """Build a predicate on `count` that selects at most `max_words` top words, using a histogram of up to 256 bins."""
    count_bin = F.floor(4 * F.log2("count"))
    bins = sorted(words.groupBy(count_bin).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in bins)
    return count_bin > next(
        (
            bin_id
            for (bin_id, _), total in zip(bins, running_totals)
            if total > max_words
        ),
        0,
    )


def _bigram_log_probabilities(counts: DataFrame) -> np.ndarray:
    """Return the log probability of each bigram's second byte given its first."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(1 << 16, np.int64)
        for chunk in iter_chunks(batches, "word"):
            histogram += np.bincount(
                _byte_bigrams(chunk["word"])[0], minlength=len(histogram)
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
        )

    smoothed_counts = np.ones((256, 256))
    partial_counts = counts.select("word").mapInArrow(
        count_bigrams, "pair long, count long"
    )
    for bigram, count in partial_counts.groupBy("pair").sum("count").collect():
        smoothed_counts.flat[bigram] += count
    return np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).ravel()


def _byte_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of the words, space-padded on both sides, and the word boundary offsets."""
    data, offsets = to_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    return np.roll(data, 1).astype(np.uint16) << 8 | data, offsets
