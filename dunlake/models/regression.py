"""Fit generalised linear models with iteratively reweighted least squares (IRLS).

IRLS needs only a few passes over the training data, uses every example, and involves no randomness,
so the model does not depend on how the data is partitioned. The algorithm matches MLlib's
`GeneralizedLinearRegression`, which deserialises and aggregates the examples row by row in every pass. Here the
executors cache them in blocks, so a pass costs one matrix product per block.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dunlake.sources import storage
from dunlake.sources.parquet import read_table
from dunlake.sources.records import from_records

log = logging.getLogger(__name__)

Family = Literal["binomial", "poisson"]

# Numeric or boolean expressions by name. They must be finite and non-null, and should be roughly unit scale.
Features = Mapping[str, Column]

# Newton steps converge quadratically: after a step this small, the next would be about its square.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 25

# Fitted means are clipped to this margin inside their valid range, so the variance is never zero.
_EPSILON = 1e-16

# Above this partition count, partial aggregates are merged in an extra stage before they are collected.
_FEW_PARTITIONS = 1000

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM that predicts a probability or share (`binomial`) or a non-negative quantity (`poisson`)."""

    family: Family
    intercept: float
    weights: Mapping[str, float]

    def predict(self, features: Features) -> Column:
        terms = [
            weight * features[name].cast("double")
            for name, weight in self.weights.items()
        ]
        score = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-score)) if self.family == "binomial" else F.exp(score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table with one row per coefficient."""
        records = [
            (self.family, *term)
            for term in {_INTERCEPT: self.intercept, **self.weights}.items()
        ]
        from_records(
            spark, records, "family string, feature string, weight double"
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        rows = read_table(spark, path).collect()
        weights = {row.feature: row.weight for row in rows}
        return cls(rows[0].family, weights.pop(_INTERCEPT), weights)


def load_or_train_model(
    spark: SparkSession, path: str | None, train: Callable[[], LinearModel]
) -> LinearModel:
    """Load the model at `path` if it exists. Otherwise train one, and save it if a path is given.

    An intercept-only model is not saved, so the next run retrains it.
    """
    if path and storage.exists(spark, path):
        return LinearModel.load(spark, path)
    model = train()
    if path and model.weights:
        model.save(spark, path)
    return model


def fit(
    examples: DataFrame,
    features: Features,
    label: Column,
    family: Family = "binomial",
    weight: Column | None = None,
    ridge: float = 5.0,
) -> LinearModel:
    """Fit a GLM that predicts `label` from `features`.

    The ridge penalty has the weight of `ridge` examples, so it regularises a small portfolio and is negligible for a
    large one. If the label or all features are constant, a warning is logged and the model predicts the smoothed mean.
    """
    with _cached_matrix_blocks(
        examples, [F.lit(1.0) if weight is None else weight, label, *features.values()]
    ) as blocks:
        model = _fit_blocks(blocks, list(features), family, ridge)
    if not model.weights:
        log.warning("The examples do not vary, so every prediction will be the same")
    log.info("Fitted %s", model)
    return model


@contextmanager
def _cached_matrix_blocks(
    examples: DataFrame, columns: Sequence[Column]
) -> Iterator[RDD[np.ndarray]]:
    """Yield an RDD with one matrix of shape (columns, examples) per Arrow batch, cached in compressed form."""
    num_columns = len(columns)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.concatenate(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            yield pa.record_batch(
                {
                    "size": [block.nbytes],
                    "data": [pa.compress(block, "lz4", asbytes=True)],
                }
            )

    def decompress_block(row: Row) -> np.ndarray:
        return np.frombuffer(pa.decompress(row.data, row.size, "lz4")).reshape(
            num_columns, -1
        )

    numeric_df = examples.select(
        *[column.cast("double").alias(f"_{i}") for i, column in enumerate(columns)]
    )
    compressed_rdd = numeric_df.mapInArrow(
        compress_batches, "size long, data binary"
    ).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield compressed_rdd.map(decompress_block)
    finally:
        compressed_rdd.unpersist()


def _combine(
    partials: RDD[np.ndarray], merge: Callable[..., np.ndarray], zero: np.ndarray
) -> np.ndarray:
    return partials.treeAggregate(
        zero,
        merge,
        merge,
        depth=1 if partials.getNumPartitions() <= _FEW_PARTITIONS else 2,
    )


def _fit_blocks(
    blocks: RDD[np.ndarray], feature_names: list[str], family: Family, ridge: float
) -> LinearModel:
    def compute_stats(block: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                block.min(axis=1),
                block.max(axis=1),
                np.r_[block[0].sum(), block[1:] @ block[0]],
            ]
        )

    def merge_stats(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.minimum(left[0], right[0]),
                np.maximum(left[1], right[1]),
                left[2] + right[2],
            ]
        )

    initial_stats = np.repeat(
        [[math.inf], [-math.inf], [0.0]], len(feature_names) + 2, axis=1
    )
    min_values, max_values, totals = _combine(
        blocks.map(compute_stats), merge_stats, initial_stats
    )
    if not np.isfinite(totals).all() or min_values[:2].min() < 0:
        raise ValueError(
            "Examples must be finite and non-null, and their labels and weights not negative"
        )
    weight_sum, label_sum = totals[:2].tolist()
    varying_indices = np.flatnonzero(min_values[2:] < max_values[2:])
    if not (min_values[1] < max_values[1] and varying_indices.size):
        return _fit_intercept_only(family, label_sum, weight_sum)

    coefs = _least_squares_step(
        blocks, varying_indices, family, ridge / weight_sum, None
    )
    for _ in range(_MAX_ITERATIONS):
        prev_coefs = coefs
        coefs = _least_squares_step(
            blocks, varying_indices, family, ridge / weight_sum, coefs
        )
        if np.abs(coefs - prev_coefs).max() < _CONVERGENCE_TOLERANCE:
            break
    intercept, *weights = coefs.tolist()
    return LinearModel(
        family,
        intercept,
        {feature_names[i]: value for i, value in zip(varying_indices, weights)},
    )


def _least_squares_step(
    blocks: RDD[np.ndarray],
    feature_indices: np.ndarray,
    family: Family,
    penalty: float,
    coefs: np.ndarray | None,
) -> np.ndarray:
    """Return the intercept and weights after one IRLS step. If `coefs` is None, initialise from the smoothed labels."""

    def compute_gram_matrix(block: np.ndarray) -> np.ndarray:
        matrix = block[np.r_[0, feature_indices + 2, 1]]
        weight = matrix[0]
        features = matrix[1:-1]
        label = matrix[-1]
        if coefs is None and family == "binomial":
            target = np.log((weight * label + 0.5) / (weight * (1 - label) + 0.5))
        elif coefs is None:
            target = np.log(np.maximum(label, 0.1))
        else:
            score = coefs[0] + coefs[1:] @ features
            if family == "binomial":
                mean = np.clip(np.exp(-np.logaddexp(0, -score)), _EPSILON, 1 - _EPSILON)
                variance = mean * (1 - mean)
            else:
                mean = variance = np.maximum(np.exp(score), _EPSILON)
            target = score + (label - mean) / variance
            weight = weight * variance
        scale = np.sqrt(weight)
        matrix[0], matrix[-1] = 1.0, target
        matrix *= scale
        return matrix @ matrix.T

    gram = _combine(blocks.map(compute_gram_matrix), np.add, np.zeros(1))
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    penalties = np.full(feature_indices.size, penalty)
    variances = covariance.diagonal()
    if coefs is None and variances[-1] > 0:
        # The initial fit applies the penalty on standardised features and targets.
        penalties *= variances[:-1] / math.sqrt(variances[-1])
    weights = np.linalg.lstsq(
        covariance[:-1, :-1] + np.diag(penalties), covariance[:-1, -1]
    )[0]
    return np.r_[means[-1] - means[:-1] @ weights, weights]


def _fit_intercept_only(family: Family, label_sum: float, weight: float) -> LinearModel:
    if family == "poisson":
        return LinearModel(
            family, math.log(label_sum / weight) if label_sum else -math.inf, {}
        )
    return LinearModel(
        family, math.log((label_sum + 0.5) / (weight - label_sum + 0.5)), {}
    )
