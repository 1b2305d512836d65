"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one tanh layer into a two-level hierarchical softmax: first the token's frequency
class, then the token within that class. A prediction thus computes a few dozen outputs instead of the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dunlake.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# Concatenated token ids and the offsets of the document boundaries.
Documents = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. `window` is the context size per side and `batch` the batch size, both in tokens."""

    vocabulary: int = 4096
    classes: int = 32
    window: int = 2
    embedding: int = 8
    hidden: int = 16
    batch: int = 8192


class _Layers(NamedTuple):
    """Per-layer views into a flat parameter vector. Output units are ordered as tokens, then classes."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Masked token model. Ids are in descending frequency order, and class `i` covers `[bounds[i], bounds[i + 1])`."""

    architecture: Architecture
    bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, architecture: Architecture
    ) -> WindowNetwork:
        """Initialize an untrained network that predicts the unigram distribution. All counts must be positive."""
        mass = np.sqrt(counts)
        cumulative_shares = (np.cumsum(mass) - mass) / mass.sum()
        _, class_starts = np.unique(
            (cumulative_shares * architecture.classes).astype(int), return_index=True
        )
        bounds = np.append(class_starts, len(counts))
        num_params = sum(map(math.prod, _parameter_shapes(architecture, bounds)))
        network = cls(architecture, bounds, np.zeros(num_params, np.float32))

        layers = network._layers(network.weights)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        layers.output_bias[:] = np.log(
            np.concatenate([counts, np.add.reduceat(counts, class_starts)])
            / counts.sum()
        )
        return network

    def log_probabilities(self, documents: Documents) -> np.ndarray:
        """Return the natural log probability of each token, given its context within the same document."""
        log_probs = np.empty(len(documents[0]))
        for positions, contexts, targets in self._batches(
            documents, np.arange(len(log_probs))
        ):
            log_probs[positions] = self.evaluate(contexts, targets)
        return log_probs

    def trained_on(
        self, chunks: Iterable[Documents], learning_rate: float
    ) -> tuple[WindowNetwork, int]:
        """Train a copy of the network for one Adagrad epoch, and return it with the number of tokens processed."""
        network = replace(self, weights=self.weights.copy())
        rng = np.random.default_rng(0)
        num_tokens = 0
        weights = network.weights
        squared_grad_sum = np.ones_like(self.weights)
        for documents in chunks:
            num_tokens += len(documents[0])
            for _, contexts, targets in self._batches(
                documents, rng.permutation(len(documents[0]))
            ):
                gradient = np.zeros_like(weights)
                network.evaluate(contexts, targets, gradient)
                squared_grad_sum += gradient * gradient
                gradient /= np.sqrt(squared_grad_sum)
                weights -= learning_rate * gradient
        return network, num_tokens

    def evaluate(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probabilities of `targets`, which must be sorted in ascending order.

        If given, `gradient` must be zeroed and is filled with the gradient of the total negative log-likelihood.
        """
        layers = self._layers(self.weights)
        grads = None if gradient is None else self._layers(gradient)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(inputs @ layers.hidden + layers.hidden_bias)
        log_probs = np.zeros(len(targets), hidden.dtype)
        hidden_grad = np.zeros_like(hidden)

        for rows, outputs, labels in self._decisions(targets):
            scores = layers.output[outputs] @ hidden[rows].T
            scores += layers.output_bias[outputs, None]
            scores -= scores.max(axis=0)
            label_indices = labels, np.arange(len(labels))
            log_probs[rows] += scores[label_indices]
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] -= np.log(sum_exp)
            if grads:
                scores /= sum_exp
                scores[label_indices] -= 1
                grads.output[outputs], grads.output_bias[outputs] = scores @ hidden[
                    rows
                ], scores.sum(axis=1)
                hidden_grad[rows] += scores.T @ layers.output[outputs]

        if grads:
            hidden_grad *= 1 - hidden * hidden
            grads.hidden[:], grads.hidden_bias[:] = (
                inputs.T @ hidden_grad,
                hidden_grad.sum(axis=0),
            )
            context_ids = contexts.T.ravel()
            input_grad = (layers.hidden @ hidden_grad.T).reshape(
                contexts.shape[1], -1, len(hidden_grad)
            )
            for dimension, column in enumerate(grads.embeddings.T):
                column[:] = np.bincount(
                    context_ids, input_grad[:, dimension].ravel(), len(column)
                )
        return log_probs

    def _decisions(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the target rows, output units and labels for each softmax in the hierarchy."""
        class_offsets = np.searchsorted(targets, self.bounds)
        yield slice(None), slice(self.bounds[-1], None), offsets_to_segment_ids(
            class_offsets
        )
        for (low, high), (start, end) in zip(
            pairwise(self.bounds.tolist()), pairwise(class_offsets.tolist())
        ):
            if end > start and high - low > 1:
                yield slice(start, end), slice(low, high), targets[start:end] - low

    def _batches(
        self, documents: Documents, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of token positions, contexts and target ids. Each document is padded with an extra token id."""
        (token_ids, offsets), window = documents, self.architecture.window
        padded = np.insert(token_ids, np.repeat(offsets, window), self.bounds[-1])
        centres = np.arange(len(token_ids)) + window * (
            offsets_to_segment_ids(offsets) + 1
        )
        context_offsets = np.delete(np.arange(-window, window + 1), window)
        for start in range(0, len(order), self.architecture.batch):
            positions = order[start : start + self.architecture.batch]
            positions = positions[np.argsort(token_ids[positions])]
            yield positions, padded.take(
                context_offsets[:, None] + centres[positions]
            ).T.astype(np.intp), token_ids[positions]

    def _layers(self, flat_params: np.ndarray) -> _Layers:
        shapes = _parameter_shapes(self.architecture, self.bounds)
        spans = pairwise(lengths_to_offsets([math.prod(shape) for shape in shapes]))
        return _Layers(
            *(
                flat_params[start:end].reshape(shape)
                for (start, end), shape in zip(spans, shapes)
            )
        )


def _parameter_shapes(
    architecture: Architecture, bounds: np.ndarray
) -> list[tuple[int, ...]]:
    vocab_size = int(bounds[-1])
    embedding_dim = architecture.embedding
    hidden_dim = architecture.hidden
    input_dim = 2 * architecture.window * embedding_dim
    output_dim = vocab_size + len(bounds) - 1
    return [
        (vocab_size + 1, embedding_dim),
        (input_dim, hidden_dim),
        (hidden_dim,),
        (output_dim, hidden_dim),
        (output_dim,),
    ]
