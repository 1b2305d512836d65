"""Document scoring by masked pseudo-likelihood, under a model trained on the whole corpus.

Every token is masked in turn and predicted from its left and right context, and the document's score is the sum of
the log probabilities (Salazar et al., "Masked language model scoring"). Text is tokenized on ASCII whitespace,
preserving case and punctuation. An out-of-vocabulary (OOV) word is predicted as the rare-word token, and then scored
among the rare words by the `lexicon`, which is trained on the word counts of the whole corpus.

Training is data-parallel. In each round every task runs Adagrad over its own partition from the same weights, and
Spark averages the results. Only the vocabulary, the weights and the most frequent lexicon entries are collected to
the driver, and all three have configurable size limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    lengths_to_offsets,
    lookup_indices,
    segment_sums,
    split_words,
)
from dunlake.llm.lexicon import (
    MAX_IN_MEMORY_WORDS,
    Lexicon,
    train_lexicon,
    word_counts,
    hash_words,
)
from dunlake.llm.window_network import Architecture, Documents, WindowNetwork
from dunlake.operators.combine import lookup
from dunlake.sources.parquet import read_table
from dunlake.sources.scratch import Workspace, materialize_to_parquet

# The placeholder for OOV words, including any over `_MAX_WORD_LENGTH` bytes. No real word is empty, so it is unique.
_RARE_TOKEN = ""
_MAX_WORD_LENGTH = 100

# Weights are averaged in slices of this length to spread the aggregation across tasks.
_SLICE_SIZE = 4096


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: a vocabulary, the network that predicts it, and a lexicon of OOV words."""

    vocabulary: pa.Array
    network: WindowNetwork
    lexicon: Lexicon

    def log_probabilities(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the natural log probability of each word given its context, and the pending keys of each text.

        Pending keys are the hashes of OOV words missing from the in-memory lexicon. The caller must add any gains
        that the on-disk lexicon has for them.
        """
        token_ids, offsets = _encode(words, self.vocabulary)
        is_rare = token_ids == self.vocabulary.index(_RARE_TOKEN).as_py()
        keys = hash_words(words.vocabulary)
        gains = self.lexicon.held_gains(keys)
        rare_log_probs = self.lexicon.spelling.log_probabilities(
            words.vocabulary
        ) + np.nan_to_num(gains)
        scores = (
            self.network.log_probabilities((token_ids, offsets))
            + rare_log_probs.take(words.codes) * is_rare
        )

        needs_lookup = is_rare & np.isnan(gains).take(words.codes)
        pending_offsets = lengths_to_offsets(
            segment_sums(needs_lookup, offsets)
        ).astype(np.int32)
        return scores, pa.ListArray.from_arrays(
            pending_offsets, keys.take(words.codes[needs_lookup])
        )


def train_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    rounds: Sequence[int] = (1, 4, 16),
    epochs: int = 1,
    learning_rate: float = 0.1,
    held_words: int = MAX_IN_MEMORY_WORDS,
) -> MaskedModel:
    """Build the vocabulary and lexicon from the `text` column, and train the network on every token.

    Null and blank texts are ignored, and duplicate rows count each time. If the corpus has no words, the model treats
    every word as OOV and gives all spellings of the same length equal probability. Training is deterministic for the
    same files and partitioning.

    Args:
        rounds: The relative share of documents in each round of an epoch. Short rounds come first, while the
            tasks' weights still diverge quickly.
        held_words: How many lexicon entries are sent to the executors. The rest are joined, so scores are unaffected.
    """
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.table(word_counts(docs))
        vocab_counts = _build_vocabulary(counts, architecture.vocabulary)
        lexicon = train_lexicon(counts, ~_is_in_vocabulary(vocab_counts), held_words)

    vocabulary = pa.array(list(vocab_counts), pa.string())
    network = WindowNetwork.from_counts(
        np.array(list(vocab_counts.values())), architecture
    )
    bucket = F.pmod(F.xxhash64("text"), F.lit(sum(rounds)))
    for start, end in list(pairwise(accumulate(rounds, initial=0))) * epochs:
        network = _train_round(
            network,
            vocabulary,
            docs.select("text").filter(bucket.between(start, end - 1)),
            learning_rate,
        )
    return MaskedModel(vocabulary, network, lexicon)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` (in nats) and per-token `perplexity` for each row's full `text`.

    A null or blank text has no tokens, a log likelihood of 0 and a null perplexity. Ids are passed through, so they
    may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            scores, pending_keys = model.log_probabilities(words)
            columns = [
                chunk["doc_id"],
                np.diff(words.offsets),
                segment_sums(scores, words.offsets),
                pending_keys,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "score", "pending"])

    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Workspace(spark) as workspace:
        scored = texts.mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, score double, pending array<long>",
        )
        scored = workspace.table(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        pending_keys = scored.select("row", F.explode("pending").alias("key"))
        matched = lookup(
            pending_keys, read_table(spark, model.lexicon.rest), "key", "inner"
        )
        gains = matched.groupBy("row").agg(F.sum("gain").alias("gain"))

        log_likelihood = (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias(
            "log_likelihood"
        )
        totals = materialize_to_parquet(
            scored.join(gains, "row", "left").select(
                "doc_id", "n_tokens", log_likelihood
            )
        )
    return totals.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _build_vocabulary(counts: DataFrame, vocab_size: int) -> dict[str, int]:
    """Return the counts of the most frequent words and the rare-word token, in descending order."""
    eligible_words = counts.filter(F.octet_length("word") <= _MAX_WORD_LENGTH).select(
        "word", "count"
    )
    vocab_counts = dict(
        eligible_words.orderBy(F.desc("count"), "word").limit(vocab_size - 1).collect()
    )
    vocab_counts[_RARE_TOKEN] = (
        (counts.agg(F.sum("count")).first()[0] or 0) - sum(vocab_counts.values()) + 1
    )
    return dict(sorted(vocab_counts.items(), key=lambda entry: -entry[1]))


def _is_in_vocabulary(vocabulary: dict[str, int]) -> Column:
    """Return a predicate for vocabulary words: those within the length limit and ranked at or above the last entry."""
    cutoff = max(
        ((-count, word) for word, count in vocabulary.items() if word != _RARE_TOKEN),
        default=None,
    )
    if cutoff is None:
        return F.lit(False)
    count, word = -cutoff[0], cutoff[1]
    meets_cutoff = (F.col("count") > count) | (
        (F.col("count") == count) & (F.col("word") <= word)
    )
    return meets_cutoff & (F.octet_length("word") <= _MAX_WORD_LENGTH)


def _encode(words: TokenizedTexts, vocabulary: pa.Array) -> Documents:
    indices = lookup_indices(words.vocabulary, vocabulary)
    return (
        np.where(indices < 0, vocabulary.index(_RARE_TOKEN).as_py(), indices).take(
            words.codes
        ),
        words.offsets,
    )


def _train_round(
    network: WindowNetwork, vocabulary: pa.Array, texts: DataFrame, learning_rate: float
) -> WindowNetwork:
    """Train a replica of the network on each partition, and average the replicas weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            _encode(split_words(chunk["text"]), vocabulary)
            for chunk in iter_chunks(batches)
        )
        trained, num_tokens = network.trained_on(documents, learning_rate)
        if num_tokens:
            starts = np.arange(0, len(trained.weights), _SLICE_SIZE)
            slices = pa.ListArray.from_arrays(
                np.append(starts, len(trained.weights)).astype(np.int32),
                trained.weights,
            )
            yield pa.record_batch(
                {
                    "first": starts,
                    "tokens": np.full(len(starts), float(num_tokens)),
                    "weights": slices,
                }
            )

    weight_slices = texts.mapInArrow(
        train_partition, "first long, tokens double, weights array<float>"
    )
    means = weight_slices.groupBy("first").agg(
        Summarizer.mean(array_to_vector(F.col("weights")), F.col("tokens"))
    )
    weights = network.weights.copy()
    for start, mean in means.collect():
        weights[start : start + _SLICE_SIZE] = mean.toArray()
    return replace(network, weights=weights)
