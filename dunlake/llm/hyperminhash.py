"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit register, encoded as
the leading zero count and the bits after the first set bit. Sketches are densified so that LSH banding also works
for short texts: each empty bucket is filled from the first non-empty bucket in a fixed random probe order.
Densified registers are flagged and excluded from similarity estimates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dunlake.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)

_BUCKET_BITS = 8
_ZERO_BITS = 5
_MANTISSA_BITS = 10
_DENSIFIED_FLAG = 1 << (_ZERO_BITS + _MANTISSA_BITS)

BUCKETS = 1 << _BUCKET_BITS
REGISTER_BYTES = 2


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts, sorted ascending within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build sets of `shingle_size`-word shingles from ASCII-lowercased texts.

        A text with fewer words yields a single shingle, and a blank text yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

        lengths = np.diff(words.offsets)
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
        )
        hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            hashes = mix64(hashes + padded[i : i + len(hashes)])

        counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
        starts = words.offsets[:-1] + shingle_size * np.arange(len(lengths))
        sorted_hashes = np.concatenate(
            [
                np.sort(hashes[start : start + count])
                for start, count in zip(starts, counts)
            ]
        )
        offsets = lengths_to_offsets(counts)
        distinct_mask = _value_change_mask(sorted_hashes, offsets)
        return cls(
            sorted_hashes[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, offsets)),
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 64-bit digest per set. Sets with equal digests, sizes and sketches are considered identical."""
        return segment_sums(self.hashes, self.offsets).view(np.int64)

    def overlaps(self, text: int, others: np.ndarray) -> np.ndarray:
        """Count the shingles that `text` shares with each of `others`. `text` must have at least one shingle."""
        text_hashes = self[text]
        other_hashes = np.concatenate([self[other] for other in others])
        is_shared = (
            text_hashes.take(np.searchsorted(text_hashes, other_hashes), mode="clip")
            == other_hashes
        )
        return segment_sums(
            is_shared,
            lengths_to_offsets(self.offsets[others + 1] - self.offsets[others]),
        )

    def sketches(self) -> np.ndarray:
        """Return the densified HyperMinHash sketches, with one row of registers per set."""
        buckets = (self.hashes >> (64 - _BUCKET_BITS)).astype(np.intp)
        min_idx = np.flatnonzero(_value_change_mask(buckets, self.offsets))
        fraction, exponent = np.frexp(
            (self.hashes[min_idx] << _BUCKET_BITS >> 11 | 1) / 2.0**53
        )
        zeros = np.minimum(-exponent, (1 << _ZERO_BITS) - 1)
        mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)

        registers = np.full((len(self.offsets) - 1, BUCKETS), _DENSIFIED_FLAG, "<u2")
        registers[offsets_to_segment_ids(self.offsets)[min_idx], buckets[min_idx]] = (
            zeros << _MANTISSA_BITS | mantissa
        )
        return _fill_empty_buckets(registers)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's estimated Jaccard similarity to each other set, and the number of buckets used per estimate."""
    is_filled = sketch < _DENSIFIED_FLAG
    num_buckets = _count_true(is_filled | (other_sketches < _DENSIFIED_FLAG))
    num_matches = _count_true(is_filled & (other_sketches == sketch))
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_buckets, num_buckets


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A collision occurs when different minima round to the same register value. A bucket's minimum is exponentially
    distributed. Register values with the same leading zero count cover intervals of equal width, so the collision
    probability is that width times the integral of the product of the two densities.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    edges = 0.5 ** np.arange((1 << _ZERO_BITS) + 1)
    masses = np.diff(np.exp(-np.outer(rate + other_rates, edges)), axis=1)
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (masses @ edges[1:])
        / (1 << _MANTISSA_BITS)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed


def _count_true(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(mask.view(np.uint64)).sum(axis=1, dtype=np.int64)


def _value_change_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a segment or differ from the previous value."""
    changed = np.ones(len(values) + 1, bool)
    changed[1:-1] = values[1:] != values[:-1]
    changed[offsets] = True
    return changed[:-1]


def _hash_numbers(values: np.ndarray) -> np.ndarray:
    return mix64(mix64(mix64(values.astype(np.uint64))))


# Entry `[i, j]` is the bucket that empty bucket `j` probes on attempt `i`.
_DENSIFICATION_ORDER = np.argsort(
    _hash_numbers(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
).astype(np.uint8)


def _fill_empty_buckets(registers: np.ndarray) -> np.ndarray:
    is_filled = registers < _DENSIFIED_FLAG
    empty_idx = np.flatnonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    source_idx = np.empty_like(empty_idx)
    pending = np.arange(len(empty_idx))
    for probe_targets in _DENSIFICATION_ORDER:
        if not pending.size:
            break
        buckets = empty_idx[pending] & (BUCKETS - 1)
        source_idx[pending] = probe_idx = (
            empty_idx[pending] - buckets + probe_targets[buckets]
        )
        pending = pending[~is_filled.take(probe_idx)]
    # Include the source and target buckets in the hash to distinguish tiny sets whose few registers happen to match.
    bucket_pairs = (source_idx & (BUCKETS - 1)) << _BUCKET_BITS | empty_idx & (
        BUCKETS - 1
    )
    registers.put(
        empty_idx,
        _DENSIFIED_FLAG
        | _hash_numbers(bucket_pairs << 16 | registers.take(source_idx)) >> 49,
    )
    return registers
