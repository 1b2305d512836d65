"""Near-duplicate document clustering with HyperMinHash LSH, verified by exact Jaccard similarity.

1. Compute a sketch for every document, and deduplicate documents with identical shingle sets.
2. Split the sketches into LSH bands. Only documents that share a band with another become candidates.
3. Partition the candidates into blocks of bounded size, co-locating those that share bands, and link matches within
   each block. A group that spans several blocks replicates a few probe documents to all of them, which connects
   the group if its members are highly similar.
4. Where a band still contains different components in different blocks, compare the members of the smaller
   component against the blocks of the larger. This resolves every remaining candidate, so no bucket is ever
   truncated. The documents sent to a block are split into block-sized partitions.

Candidate pairs exist only inside a task, which skips those that are already connected and returns at most one edge
per document. The cost of a large group of near duplicates is therefore linear in its size, plus one comparison with
its members for each document that is similar to them but below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.names import quoted
from dunlake.llm.batches import iter_chunks
from dunlake.llm.hyperminhash import (
    BUCKETS,
    REGISTER_BYTES,
    ShingleSets,
    estimate_jaccard,
    mix64,
)
from dunlake.operators.combine import broadcast_if_small, lookup
from dunlake.operators.components import connected_components
from dunlake.sources.scratch import Workspace, materialize_to_parquet

# Target shingles per block. A sketch counts as one shingle per register, which also bounds the number of documents.
BLOCK_SHINGLES = 500_000

_PROBES_PER_GROUP = 16

# The maximum probability that a pair exactly at the threshold shares no band, and the number of standard errors by
# which a Jaccard estimate may fall below the threshold before the pair is pruned.
_LSH_FALSE_NEGATIVE_RATE = 1e-5
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of `percent` or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 5 to 100 percent."
            )

    @property
    def band_registers(self) -> int:
        """The largest band size, in registers, that meets the target false negative rate at the threshold."""
        threshold = self.percent / 100
        return max(
            size
            for size in range(1, 33)
            if (1 - threshold**size) ** (BUCKETS // size) <= _LSH_FALSE_NEGATIVE_RATE
        )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` for each row.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than a shingle is one
    shingle. Rows with null or blank text, or a null `doc_id`, match nothing. Rows that share a `doc_id` belong to
    the same cluster. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.table(_compute_sketches(texts, config.words))
        valid_sketches = sketches.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        collisions = workspace.table(
            _find_band_collisions(valid_sketches, config.band_registers)
        )
        candidates = workspace.table(
            _pack_into_blocks(texts, collisions, block_shingles, workspace)
        )

        singletons = candidates.withColumns(
            {"component": F.col("doc_id"), "seeks": F.lit(True), "hosts": F.lit(True)}
        )
        replicated = singletons.withColumn("block", F.explode("tour")).withColumn(
            "part", F.lit(0)
        )
        components = connected_components(_link_within_blocks(replicated, config))
        cross_block_edges = _link_within_blocks(
            _plan_cross_block_comparisons(
                candidates, collisions, components, block_shingles, workspace
            ),
            config,
        )
        components = connected_components(
            components.union(cross_block_edges).union(
                _link_identical_shingle_sets(valid_sketches)
            )
        )

        labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
        flagged = labelled.withColumn(
            "kept", F.col("component").eqNullSafe(F.col("doc_id"))
        )
        return materialize_to_parquet(
            flagged.withColumnRenamed("component", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest `doc_id` in each cluster.

    If several rows share that id, the one whose JSON form sorts first is kept. Rows with a null id are all kept.
    """
    clusters = cluster_near_duplicates(docs, config).dropna(subset="doc_id")
    duplicate_ids = materialize_to_parquet(
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    tied_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "semi"
    )
    rows = tied_docs.select(F.struct("*").alias("row"))
    deduplicated = (
        rows.groupBy("row.doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return unique_docs.union(deduplicated).select(*map(quoted, docs.columns))


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = ShingleSets.of(chunk["text"], width)
            sketches = pa.array(
                [registers.tobytes() for registers in sets.sketches()], pa.binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes(),
                    "digest": sets.digests(),
                    "sketch": sketches,
                }
            )

    return texts.mapInArrow(
        sketch_partition, "doc_id long, n_shingles long, digest long, sketch binary"
    )


def _with_component(df: DataFrame, classes: DataFrame) -> DataFrame:
    labelled = lookup(df, classes.withColumnRenamed("node", "doc_id"), "doc_id")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicated document to the smallest `doc_id` with the same shingle set."""
    hashed = sketches.select(
        "doc_id", "digest", F.xxhash64("n_shingles", "sketch").alias("summary")
    )
    groups = hashed.groupBy("digest", "summary").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    return lookup(
        hashed, groups.filter("copies > 1"), ["digest", "summary"], "inner"
    ).select("doc_id", "first")


def _find_band_collisions(sketches: DataFrame, band_registers: int) -> DataFrame:
    """Return the members of each `band` shared by distinct shingle sets, with the band's smallest id as `anchor`."""
    distinct = sketches.groupBy("digest", "n_shingles", "sketch").agg(
        F.min("doc_id").alias("doc_id")
    )
    band_bytes = band_registers * REGISTER_BYTES
    exploded = distinct.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS // band_registers - 1)))
    )
    band_hash = F.xxhash64(
        "number", F.substring("sketch", F.col("number") * band_bytes + 1, band_bytes)
    )
    bands = exploded.select(band_hash.alias("band"), "doc_id", "n_shingles")
    shared = (
        bands.groupBy("band")
        .agg(F.min("doc_id").alias("anchor"), F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    return lookup(bands, shared.drop("sets"), "band", "inner")


def _pack_into_blocks(
    texts: DataFrame, collisions: DataFrame, block_shingles: int, workspace: Workspace
) -> DataFrame:
    """Return each candidate's `text`, `weight`, primary `block` and `tour` (the blocks it is sent to).

    Candidates are grouped by anchor, the smallest id with which they share a band. Probe documents are sent to
    every block of their group, and all others only to their primary block.
    """
    weight = (F.max("n_shingles") + BUCKETS).alias("weight")
    candidates = workspace.table(
        collisions.groupBy("doc_id").agg(F.min("anchor").alias("anchor"), weight)
    )
    blocks_needed = F.floor(F.sum("weight") / block_shingles) + 1
    num_blocks = candidates.agg(blocks_needed).first()[0] or 1
    groups = candidates.groupBy("anchor").agg(
        blocks_needed.alias("parts"), F.count("*").alias("crowd")
    )

    def get_block_id(salt: Column) -> Column:
        return (F.pmod(F.xxhash64("anchor"), F.lit(num_blocks)) + salt) % num_blocks

    doc_salt = F.pmod(F.xxhash64("doc_id"), "parts")
    is_probe = F.pmod(F.xxhash64("anchor", "doc_id"), "crowd") < _PROBES_PER_GROUP
    salts = F.when(is_probe, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(doc_salt)
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id").distinct()
    return lookup(candidate_texts, groups, "anchor").select(
        "doc_id",
        "text",
        "weight",
        get_block_id(doc_salt).alias("block"),
        F.transform(salts, get_block_id).alias("tour"),
    )


def _plan_cross_block_comparisons(
    candidates: DataFrame,
    collisions: DataFrame,
    classes: DataFrame,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the documents to compare with a larger component in another block, plus the documents in those blocks.

    The query documents (`seeks`) sent to a block are hash-partitioned into parts of about `block_shingles`, and the
    block's own documents (`hosts`) are replicated to every `part`.
    """
    assignments = _with_component(
        candidates.select("doc_id", "block").distinct(), classes
    )
    with_sizes = lookup(
        assignments, assignments.groupBy("component").count(), "component"
    )
    ranked = broadcast_if_small(
        workspace.table(with_sizes.withColumn("rank", F.struct("count", "component")))
    )

    band_members = collisions.join(ranked, "doc_id")
    band_blocks = band_members.groupBy("band", F.col("block").alias("venue")).agg(
        F.max("rank").alias("host_rank")
    )
    band_stats = band_blocks.groupBy("band").agg(
        F.max("host_rank").alias("top_rank"), F.count("*").alias("venues")
    )
    # A band's largest component is never sent elsewhere. Filter it out first to avoid joining it to all its blocks.
    lower_ranked = lookup(
        band_members,
        band_stats.filter("venues > 1"),
        "band",
        "semi",
        F.col("rank") < F.col("top_rank"),
    )
    needs_comparison = (F.col("rank") < F.col("host_rank")) & (
        F.col("block") != F.col("venue")
    )
    routes = workspace.table(
        lookup(lower_ranked, band_blocks, "band", "inner", needs_comparison)
        .select("doc_id", "venue")
        .distinct()
    )

    labelled = candidates.join(ranked.select("doc_id", "component"), "doc_id")
    weighted_routes = lookup(
        routes, candidates.select("doc_id", "weight"), "doc_id", "inner"
    )
    num_parts = F.ceil(F.sum("weight") / block_shingles).alias("parts")
    target_blocks = broadcast_if_small(
        workspace.table(
            weighted_routes.groupBy(F.col("venue").alias("block")).agg(num_parts)
        )
    )
    routed_docs = (
        labelled.join(routes, "doc_id")
        .withColumn("block", F.col("venue"))
        .drop("venue")
    )
    salt = F.pmod(F.xxhash64("block", "doc_id", "text"), "parts")
    queries = routed_docs.join(target_blocks, "block").withColumn("part", salt)
    targets = labelled.join(target_blocks, "block").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    combined = queries.withColumn("seeks", F.lit(True)).unionByName(
        targets.withColumn("seeks", F.lit(False))
    )
    return combined.withColumn("hosts", ~F.col("seeks"))


def _link_within_blocks(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between the components of matching query (`seeks`) and target (`hosts`) rows per block and part."""

    def find_edges(block: pa.Table) -> pa.Table:
        edges = np.array(list(_Block(block, config).links()), np.int64).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    blocks = df.select("block", "part", "component", "text", "seeks", "hosts").groupBy(
        "block", "part"
    )
    return blocks.applyInArrow(find_edges, "one long, other long")


class _Block:
    """The documents compared within a single task."""

    def __init__(self, table: pa.Table, config: SimilarityConfig) -> None:
        self._percent = config.percent
        self._components = table["component"].to_numpy().copy()
        self._seekers, self._hosts = (
            np.flatnonzero(table[role].to_numpy()) for role in ("seeks", "hosts")
        )
        self._sets = ShingleSets.of(table["text"].combine_chunks(), config.words)
        self._sizes, self._sketches = self._sets.sizes(), self._sets.sketches()

        band_size = config.band_registers
        self._bands = np.zeros((len(table), BUCKETS // band_size), np.uint64)
        for offset in range(band_size):
            self._bands = mix64(
                self._bands
                + self._sketches[:, offset::band_size][:, : BUCKETS // band_size]
            )
        self._host_bands = self._bands[self._hosts].T.copy()

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield verified edges that form a spanning forest of the matching components."""
        components = self._components
        for query in self._seekers:
            candidates = self._candidates(query)
            batch_size = 1
            while candidates.size:
                for matched_component in np.unique(
                    components[self._confirmed(query, candidates[:batch_size])]
                ):
                    yield components[query], matched_component
                    components[components == matched_component] = components[query]
                remaining = candidates[batch_size:]
                candidates = remaining[components[remaining] != components[query]]
                batch_size = batch_size * 8

    def _candidates(self, query: int) -> np.ndarray:
        """Return targets in other components that share a band and may meet the threshold, highest estimate first."""
        targets = self._hosts[
            (self._host_bands == self._bands[query, :, None]).any(axis=0)
        ]
        targets = targets[self._components[targets] != self._components[query]]
        if not targets.size:
            return targets
        sketches = self._sketches
        sizes = self._sizes
        threshold = self._percent / 100
        estimates, buckets = estimate_jaccard(
            sketches[query], sizes[query], sketches[targets], sizes[targets]
        )
        margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
            + 1 / buckets
        )
        is_candidate = estimates >= threshold - margin
        return targets[is_candidate][np.argsort(-estimates[is_candidate])]

    def _confirmed(self, query: int, hosts: np.ndarray) -> np.ndarray:
        overlaps = self._sets.overlaps(query, hosts)
        return hosts[
            100 * overlaps
            >= self._percent * (self._sizes[query] + self._sizes[hosts] - overlaps)
        ]
