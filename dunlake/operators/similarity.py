"""Near-duplicate text detection using the Jaccard similarity of character trigram sets.

MinHash LSH banding (Broder 1997; Indyk and Motwani 1998) hashes similar texts into the same bucket, and every
candidate pair is verified exactly. There are therefore no false positives and few false negatives.

Common boilerplate, such as a placeholder address, produces oversized buckets of dissimilar texts. These
buckets are never truncated. Instead, they are re-banded with new hash functions for as long as that at least
halves their comparisons. Otherwise, the bucket's texts really are similar and are compared in blocks.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.expressions import with_pushdown_barrier
from dunlake.operators.combine import join_in_blocks, lookup, union_by_name
from dunlake.sources.scratch import materialize_to_parquet

SHINGLE_LENGTH = 3
LARGE_BUCKET_THRESHOLD = 200

# For a pair exactly at the threshold: the minimum probability of colliding in a given band, and the maximum
# probability of colliding in none. Pairs above the threshold have much higher recall.
_BAND_COLLISION_PROBABILITY = 0.15
_LSH_FALSE_NEGATIVE_RATE = 0.005


def trigram_similarity(left: Column, right: Column) -> Column:
    """Compute the exact trigram Jaccard similarity of two texts of at least three characters."""
    pattern = F.lit(f"(?s)(?=(.{{{SHINGLE_LENGTH}}}))")
    trigrams_a = F.regexp_extract_all(left, pattern, 1)
    trigrams_b = F.regexp_extract_all(right, pattern, 1)
    return F.array_size(F.array_intersect(trigrams_a, trigrams_b)) / F.array_size(
        F.array_union(trigrams_a, trigrams_b)
    )


def similar_pairs(
    texts: DataFrame, threshold: float, crowded: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return the row pairs of `texts`, as structs `a` and `b`, with a `similarity` of at least `threshold`.

    `texts` must have a unique bigint `text_id` (the smaller ID goes in `a`), a `text` of at least three
    characters, and a nullable `owner`. Texts with the same owner are not paired. `texts` is scanned several
    times, so it should be materialized.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    candidates = _pairs_in_buckets(
        candidate_buckets(texts, threshold, crowded), crowded
    )
    for side in "ab":
        side_df = texts.select(
            F.col("text_id").alias(f"id_{side}"), F.struct("*").alias(side)
        )
        candidates = candidates.join(side_df, f"id_{side}")
    similarity = with_pushdown_barrier(
        trigram_similarity(F.col("a.text"), F.col("b.text"))
    ).alias("similarity")
    return candidates.select("a", "b", similarity).filter(
        F.col("similarity") >= threshold
    )


def candidate_buckets(texts: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Return the members (`bucket`, `size`, `text_id`) of the LSH buckets that contain candidate pairs.

    `origin` is the parent bucket that was split for having more than `crowded` members, or 0 if there is none.
    """
    size = F.col("size")
    members = _build_lsh_buckets(
        texts.withColumn("origin", F.lit(0).cast("long")), threshold, seed=0
    )
    final_buckets = []
    for seed in count(1):
        final_buckets.append(members.filter(size <= crowded))
        oversized = members.filter(size > crowded)
        if oversized.isEmpty():
            return union_by_name(*final_buckets)

        to_split = oversized.select(F.col("bucket").alias("origin"), "text_id").join(
            texts, "text_id"
        )
        sub_buckets = _build_lsh_buckets(to_split, threshold, seed)
        comparisons = union_by_name(
            oversized.select(
                F.col("bucket").alias("origin"), (size - 1).alias("before")
            ),
            sub_buckets.select("origin", (size - 1).alias("after")),
        )
        split_results = comparisons.groupBy("origin").agg(
            (2 * F.sum("after") > F.sum("before")).alias("alike")
        )
        unsplittable = materialize_to_parquet(
            split_results.filter("alike").select("origin")
        )
        final_buckets.append(
            oversized.join(unsplittable.toDF("bucket"), "bucket", "semi")
        )
        members = sub_buckets.join(unsplittable, "origin", "anti")


def _build_lsh_buckets(texts: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Assign texts to LSH buckets within their `origin`, and return the members of buckets with a candidate pair.

    A bucket's `main_owner` is the owner of a member sampled by hash, so it is most likely the dominant owner.
    """
    band = F.explode(_band_keys(F.col("text"), threshold, seed))
    owner = F.col("owner")
    size = F.count("*")
    members = materialize_to_parquet(
        texts.withColumn("band", band).select(
            F.xxhash64("origin", "band").alias("bucket"), "origin", "text_id", owner
        )
    )
    buckets = members.groupBy("bucket").agg(
        size.alias("size"),
        F.min_by(owner, F.xxhash64("text_id")).alias("main_owner"),
        ((size > 1) & ((F.count(owner) < size) | (F.min(owner) < F.max(owner)))).alias(
            "has_pair"
        ),
    )
    return materialize_to_parquet(
        lookup(members, buckets.filter("has_pair").drop("has_pair"), "bucket", "inner")
    )


def _pairs_in_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the distinct pairs `id_a` < `id_b` that share a bucket but not an owner.

    Every such pair includes a text not owned by `main_owner`, so only those texts are needed on the probe side.
    """

    def owner_differs_from(owner_col: str) -> Column:
        return F.coalesce(F.col("owner") != F.col(owner_col), F.lit(True))

    probe_df = members.filter(owner_differs_from("main_owner")).select(
        "bucket",
        "size",
        F.col("text_id").alias("guest_id"),
        F.col("owner").alias("guest_owner"),
    )
    return (
        join_in_blocks(probe_df, members, "bucket", "text_id", block_size)
        .filter(
            (F.col("text_id") != F.col("guest_id")) & owner_differs_from("guest_owner")
        )
        .select(
            F.least("text_id", "guest_id").alias("id_a"),
            F.greatest("text_id", "guest_id").alias("id_b"),
        )
        .distinct()
    )


def _band_keys(text: Column, threshold: float, seed: int) -> Column:
    """Compute one hash key per band of a text's MinHash signature.

    Spark's higher-order array functions are interpreted, and too slow for hundreds of hashes per shingle.
    NumPy vectorizes each hash over a whole Arrow batch instead.
    """
    hashes_per_band = min(
        max(int(math.log(_BAND_COLLISION_PROBABILITY, threshold)), 1), 32
    )
    num_bands = math.ceil(
        math.log(_LSH_FALSE_NEGATIVE_RATE, 1 - threshold**hashes_per_band)
    )
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(num_bands, hashes_per_band), dtype=np.uint32
        )
        | 1
    )
    mix_constant = np.uint64(0x9E3779B97F4A7C15)

    @F.arrow_udf("array<long>")
    def band_keys(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        text_ends = np.cumsum([len(text) for text in texts])
        cross_boundary_indices = np.concatenate(
            [text_ends[:-1] - 2, text_ends[:-1] - 1]
        )
        shingles = np.delete(
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:],
            cross_boundary_indices,
        )
        shingle_starts = np.concatenate([[0], text_ends[:-1]]) - 2 * np.arange(
            len(texts)
        )
        for _ in range(2):
            shingles = (shingles ^ shingles >> 29) * mix_constant
        shingles = (shingles >> 32).astype(np.uint32)

        keys = np.zeros((num_bands, len(texts)), np.uint64)
        for key, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                key *= mix_constant
                key += np.minimum.reduceat(shingles * multiplier, shingle_starts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return band_keys(text)
