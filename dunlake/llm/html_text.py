"""Extract the main text of web pages by removing boilerplate repeated across each host.

A host's pages are concatenated into one token stream of words and tags. A suffix array groups identical passages
(token n-grams), which gives each block's page frequency: the number of distinct pages it appears on. Blocks covered
by repeated passages are dropped as site boilerplate, and unique text is kept.

Frequency alone cannot detect one-off ads or comments, or any boilerplate on a single-page host, and it would
misclassify republished articles. So blocks that the markup identifies as boilerplate are also dropped, an explicit
article only loses text repeated on nearly every page, and blocks no more frequent than the page's own content are
not treated as repeats. On pages without an explicit article, a run of paragraphs that is mostly page-specific is
treated as one, which preserves a quotation or license that also appears on some other pages.

Large hosts are hash-partitioned into shards of bounded size, each with its own suffix array. Counts are summed across
shards, so the output does not depend on the sharding. A passage that reaches the host-wide threshold must reach that
threshold divided by the shard count in at least one shard. Only those candidates are aggregated across all shards,
which avoids shuffling the pages' unique text.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    split_words,
)
from dunlake.llm.columns import null_to_empty, url_host
from dunlake.llm.html_blocks import ARTICLE, UNMARKED, Block, parse_blocks
from dunlake.llm.hyperminhash import mix64
from dunlake.operators.combine import broadcast_if_small, lookup
from dunlake.sources.scratch import Workspace, materialize_to_parquet

# Target HTML size per shard. Each shard gets one suffix array.
SHARD_BYTES = 4 << 20

# Per-page overhead added to the HTML size, so that shards of empty pages are also bounded.
_PAGE_BYTES = 256

# Maximum number of passages or page indices to broadcast. Above this, the joins shuffle.
_MAX_BROADCAST_VALUES = 1_000_000

_SHARD_KEYS = ["host", "shard"]

# Page layout tags. The blocks between two of them form one run of paragraphs.
_LAYOUT_TAG = re.compile(
    r"</?(?:article|aside|body|center|div|footer|form|header|main|nav|section|td)>"
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    Attributes:
        tokens: Minimum length of a repeated passage, in words and tags.
        coverage: Minimum fraction of a block's words that repeated passages must cover.
        anywhere: Minimum count and fraction of a host's distinct pages that must contain those passages.
        in_article: The same thresholds for blocks inside an explicit or inferred article.
    """

    tokens: int = 8
    coverage: float = 0.7
    anywhere: tuple[int, float] = (2, 0.05)
    in_article: tuple[int, float] = (8, 0.9)


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main text of each page (`page_id`, `url`, `html`), returning `page_id`, `url`, `text` and `n_chars`.

    The text contains the retained blocks in page order, one per line. It is empty if the HTML is null or has no main
    text. Pages without a host are grouped as one host. Duplicate pages are counted once, but each gets an output row.
    Other columns are ignored, and empty input returns no rows.
    """
    pages_with_host_df = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        url_host("url").alias("host"),
    )
    with Workspace(pages.sparkSession) as workspace:
        num_shards = F.ceil(F.sum(F.octet_length("html") + _PAGE_BYTES) / shard_bytes)
        large_hosts_df = workspace.table(
            pages_with_host_df.groupBy("host")
            .agg(num_shards.alias("shards"))
            .filter("shards > 1")
        )
        large_hosts_df = broadcast_if_small(large_hosts_df)
        shards_df = materialize_to_parquet(
            _build_shards(pages_with_host_df, large_hosts_df)
        )
        host_sizes_df, frequent_passages_df = _count_passages_by_host(
            shards_df.join(large_hosts_df, "host", "semi"), config, workspace
        )

    def extract_shard_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            distinct_pages, rows = _unpack_shard(shard["content"])
            page_texts = extract_host_texts(
                distinct_pages, config, shard["num_pages"], shard["common"] or ()
            )
            page_ids, urls, page_indices, copy_counts = zip(*rows)
            texts = pa.array(page_texts, pa.string()).take(list(page_indices))
            columns = [
                pa.array(page_ids, pa.int64()),
                pa.array(urls, pa.string()),
                texts,
                list(copy_counts),
            ]
            yield pa.record_batch(columns, ["page_id", "url", "text", "copies"])

    shards_with_sizes_df = lookup(
        shards_df.drop("digests"), broadcast_if_small(host_sizes_df), "host"
    )
    enriched_shards_df = _with_shard_entries(
        shards_with_sizes_df,
        frequent_passages_df,
        F.array("passage", "pages"),
        "common",
    )
    texts_df = enriched_shards_df.mapInArrow(
        extract_shard_texts, "page_id long, url string, text string, copies long"
    )
    exploded_df = texts_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_host_texts(
    pages: Sequence[Sequence[Block]],
    config: BoilerplateConfig = BoilerplateConfig(),
    host_page_count: int | None = None,
    frequent_passages: Sequence[Sequence[int]] = (),
) -> list[str]:
    """Return the main text of each of a host's distinct pages.

    If `pages` is a subset of a host with `host_page_count` pages, `frequent_passages` must hold the hash and host-wide
    page count of each of their passages that is frequent enough to affect the result.
    """
    stream = _TokenStream(pages, config)
    num_pages = host_page_count or len(pages)
    page_counts = (
        stream.look_up(frequent_passages)
        if host_page_count
        else stream.count(range(num_pages))[0]
    )
    block_frequencies = iter(stream.block_spreads(page_counts).tolist())
    texts = []
    for blocks in pages:
        zone = max([UNMARKED, *(block.zone for block in blocks)])
        body_blocks = [
            (block, frequency)
            for block, frequency in zip(blocks, block_frequencies)
            if block.zone == zone
        ]
        min_threshold = _estimate_copy_count(body_blocks, num_pages) + 1
        default_threshold, article_threshold = (
            max(min_pages, min_fraction * num_pages, min_threshold)
            for min_pages, min_fraction in (config.anywhere, config.in_article)
        )
        content_lines = []
        for run in [body_blocks] if zone == ARTICLE else _split_block_runs(body_blocks):
            is_mostly_unique = (
                sum(
                    len(block.text) * (1 if frequency < default_threshold else -1)
                    for block, frequency in run
                )
                > 0
            )
            threshold = (
                article_threshold
                if zone == ARTICLE or is_mostly_unique
                else default_threshold
            )
            content_lines += [
                block.text for block, frequency in run if frequency < threshold
            ]
        texts.append("\n".join(content_lines))
    return texts


def build_suffix_array(stream: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a stream of small non-negative integers by their first `depth` tokens, via prefix doubling.

    Returns the start offset of each suffix, and a mask of suffixes whose first `depth` tokens differ from the previous
    suffix's. The sort is stable, so ties stay in stream order.
    """
    ranks = stream.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        prefix_length += step
        keys = ranks * (ranks.max() + 1) + np.pad(ranks, (0, step))[step:]
        suffixes = np.argsort(keys, stable=prefix_length == depth)
        is_new_prefix = np.diff(keys[suffixes], prepend=-1) != 0
        if prefix_length == depth:
            return suffixes, is_new_prefix
        ranks[suffixes] = np.cumsum(is_new_prefix)


def _build_shards(
    pages_with_host_df: DataFrame, large_hosts_df: DataFrame
) -> DataFrame:
    """Return one row per `host` and `shard`, with its compressed `content` and the `digests` of its distinct pages."""

    @F.arrow_udf("binary")
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_compress(parse_blocks(html.as_py())) for html in pages], pa.binary()
        )

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page_to_index: dict[bytes, int] = {}
        row_counts: Counter[tuple[int | None, str | None, int]] = Counter()
        for batch in batches:
            for page_id, url, blocks in zip(
                *(batch[name].to_pylist() for name in ("page_id", "url", "blocks"))
            ):
                row_counts[
                    page_id,
                    url,
                    page_to_index.setdefault(
                        zstandard.decompress(blocks), len(page_to_index)
                    ),
                ] += 1
        content = _compress(
            [
                list(map(json.loads, page_to_index)),
                [(*row, copy_count) for row, copy_count in row_counts.items()],
            ]
        )
        values = [
            *(part.as_py() for part in key),
            content,
            list(map(xxhash.xxh3_128_digest, page_to_index)),
        ]
        yield pa.record_batch(
            [[value] for value in values], [*_SHARD_KEYS, "content", "digests"]
        )

    shard = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("shards", F.lit(1))
    ).alias("shard")
    parsed_df = lookup(pages_with_host_df, large_hosts_df, "host").select(
        "host", shard, "page_id", "url", parse_pages("html").alias("blocks")
    )
    return parsed_df.groupBy(_SHARD_KEYS).applyInArrow(
        pack_shard, "host string, shard long, content binary, digests array<binary>"
    )


def _compress(value: Sequence) -> bytes:
    return zstandard.compress(
        json.dumps(value, ensure_ascii=False, separators=(",", ":")).encode()
    )


def _unpack_shard(content: bytes) -> tuple[list[list[Block]], list[list]]:
    """Deserialize a shard into its distinct pages and its rows of (page ID, URL, page index, copy count)."""
    pages, rows = json.loads(zstandard.decompress(content))
    return [list(map(Block._make, blocks)) for blocks in pages], rows


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _with_shard_entries(
    shards_df: DataFrame, entries_df: DataFrame, entry: Column, output_col: str
) -> DataFrame:
    """Add an array column of each shard's entries, which is null for shards that have none."""
    entry_lists_df = entries_df.groupBy(_SHARD_KEYS).agg(
        F.collect_list(entry).alias(output_col)
    )
    return shards_df.join(
        entry_lists_df.hint(
            "broadcast" if entries_df.count() <= _MAX_BROADCAST_VALUES else "merge"
        ),
        _SHARD_KEYS,
        "left",
    )


def _count_passages_by_host(
    shards_df: DataFrame, config: BoilerplateConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each host's `num_pages`, and the host-wide `pages` count of every frequent `passage` in each shard.

    Passages below both thresholds and on fewer than half of the pages are omitted, as they behave like unique ones.
    """

    def count_shard_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            stream = _TokenStream(_unpack_shard(shard["content"])[0], config)
            page_counts, passage_starts = stream.count(shard["places"] or [])
            passage_starts = passage_starts[
                page_counts[passage_starts] >= shard["least"]
            ]
            arrays = [
                pa.array([values[passage_starts]], pa.list_(pa.int64()))
                for values in (stream.hashes(), page_counts)
            ]
            yield pa.record_batch(
                [[shard["host"]], [shard["shard"]], *arrays],
                [*_SHARD_KEYS, "passage", "pages"],
            )

    # A page duplicated across shards is counted only by its owner shard. The others emit its passages but add no count.
    shard_pages_df = shards_df.select(
        *_SHARD_KEYS, F.posexplode("digests").alias("place", "digest")
    )
    owner = F.min(F.struct(F.xxhash64("digest", "shard"), "shard", "place")).alias(
        "home"
    )
    page_owners_df = workspace.table(
        shard_pages_df.groupBy("host", "digest").agg(owner).select("host", "home.*")
    )
    host_aggs = F.count("*").alias("num_pages"), F.count_distinct("shard").alias(
        "shards"
    )
    host_sizes_df = materialize_to_parquet(
        page_owners_df.groupBy("host").agg(*host_aggs)
    )
    shards_with_indices_df = _with_shard_entries(
        shards_df.drop("digests"), page_owners_df, F.col("place"), "places"
    )
    enriched_shards_df = shards_with_indices_df.join(
        broadcast_if_small(host_sizes_df), "host"
    )

    def get_passage_counts(min_pages: Column) -> DataFrame:
        schema = "host string, shard long, passage array<long>, pages array<long>"
        arrays_df = enriched_shards_df.withColumn("least", min_pages).mapInArrow(
            count_shard_passages, schema
        )
        return arrays_df.select(
            *_SHARD_KEYS, F.inline(F.arrays_zip("passage", "pages"))
        )

    num_pages = F.col("num_pages")
    thresholds = (config.anywhere, config.in_article, (2, 0.5))
    min_frequency = F.least(
        *(
            F.greatest(F.lit(min_pages), F.floor(num_pages * min_fraction))
            for min_pages, min_fraction in thresholds
        )
    )
    candidates_df = workspace.table(
        get_passage_counts(min_frequency / F.col("shards")).select("passage").distinct()
    )
    shard_counts_df = workspace.table(
        get_passage_counts(F.lit(0)).join(
            broadcast_if_small(candidates_df, _MAX_BROADCAST_VALUES), "passage", "semi"
        )
    )
    host_counts_df = shard_counts_df.groupBy("host", "passage").agg(
        F.sum("pages").alias("pages")
    )
    frequent_passages_df = lookup(
        host_counts_df,
        broadcast_if_small(host_sizes_df),
        "host",
        "semi",
        F.col("pages") >= min_frequency,
    )
    return host_sizes_df, materialize_to_parquet(
        lookup(
            shard_counts_df.drop("pages"),
            frequent_passages_df,
            ["host", "passage"],
            "inner",
        )
    )


class _TokenStream:
    """Distinct pages concatenated into one stream of words and tags. A passage (n-gram) starts at every token."""

    def __init__(
        self, pages: Sequence[Sequence[Block]], config: BoilerplateConfig
    ) -> None:
        runs = []
        self._is_text = []
        self._repeats = config
        for blocks in pages:
            runs += [
                *(run for block in blocks for run in (block.tags, block.text)),
                "<>",
            ]
            self._is_text += [False, True] * len(blocks) + [False]
        self._tokens = split_words(pa.array(runs, pa.string()))
        self._run_of = offsets_to_segment_ids(self._tokens.offsets)
        page_run_offsets = lengths_to_offsets([2 * len(blocks) + 1 for blocks in pages])
        self._page_of = offsets_to_segment_ids(page_run_offsets)[self._run_of]
        self._ends = self._tokens.offsets[page_run_offsets[1:]] - 1

    def count(self, page_indices: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Count how many of the pages in `page_indices` contain the passage starting at each token.

        Also returns one start offset for each distinct full-length passage.
        """
        codes = self._tokens.codes.copy()
        # End each page with a unique sentinel token so that passages cannot match across page boundaries.
        codes[self._ends] = len(self._tokens.vocabulary) + np.arange(len(self._ends))
        suffixes, is_new_passage = build_suffix_array(codes, self._repeats.tokens)
        passage_ids = np.cumsum(is_new_passage) - 1
        suffix_pages = self._page_of[suffixes]
        is_first_on_page = is_new_passage | (np.diff(suffix_pages, prepend=-1) != 0)
        is_first_on_page &= np.isin(np.arange(len(self._ends)), page_indices)[
            suffix_pages
        ]
        page_counts = np.empty(len(suffixes), np.int64)
        page_counts[suffixes] = np.bincount(
            passage_ids[is_first_on_page], minlength=passage_ids[-1] + 1
        )[passage_ids]
        starts = suffixes[is_new_passage]
        return (
            page_counts,
            starts[starts + self._repeats.tokens <= self._ends[self._page_of[starts]]],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the passage starting at each token. Hashes are consistent across shards."""
        vocabulary_bytes = self._tokens.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self._tokens.codes]
        padded = np.pad(token_hashes, (0, self._repeats.tokens))
        hashes = np.zeros_like(token_hashes)
        padded[self._ends] = 0
        for step in range(self._repeats.tokens):
            hashes = mix64(hashes + padded[step : step + len(hashes)])
        return hashes.view(np.int64)

    def look_up(self, frequent_passages: Sequence[Sequence[int]]) -> np.ndarray:
        """Look up the page count of each token's passage in (hash, count) pairs, defaulting to 1."""
        hashes, page_counts = np.array(frequent_passages, np.int64).reshape(-1, 2).T
        return np.append(page_counts, 1)[
            lookup_indices(pa.array(self.hashes()), pa.array(hashes))
        ]

    def block_spreads(self, page_counts: np.ndarray) -> np.ndarray:
        """Return each block's page frequency: the highest page count at which passages meet the coverage threshold."""
        token_frequencies = page_counts.copy()
        offsets = self._tokens.offsets
        for shift in range(1, self._repeats.tokens):
            np.maximum(
                token_frequencies[shift:],
                page_counts[:-shift],
                out=token_frequencies[shift:],
            )

        sorted_by_run = np.sort(self._run_of << 32 | token_frequencies) & 0xFFFFFFFF
        starts = offsets[:-1][self._is_text]
        lengths = np.diff(offsets)[self._is_text]
        return sorted_by_run[
            starts + (lengths * (1 - self._repeats.coverage)).astype(np.int64)
        ]


def _split_block_runs(
    body_blocks: Sequence[tuple[Block, int]],
) -> Iterator[Sequence[tuple[Block, int]]]:
    starts = [
        index
        for index, (block, _) in enumerate(body_blocks)
        if not index or _LAYOUT_TAG.search(block.tags)
    ]
    return (
        body_blocks[start:end] for start, end in pairwise([*starts, len(body_blocks)])
    )


def _estimate_copy_count(
    body_blocks: Sequence[tuple[Block, int]], num_pages: int
) -> int:
    """Estimate how many pages contain this page's main content.

    Uses the length-weighted median frequency of the blocks found on at most half of the host's pages, falling back to
    the lowest frequency if there are none.
    """
    if not body_blocks:
        return 1
    min_frequency = min(frequency for _, frequency in body_blocks)
    block_stats = sorted(
        (frequency, len(block.text))
        for block, frequency in body_blocks
        if frequency <= max(num_pages / 2, min_frequency)
    )
    cumulative_lengths = list(accumulate(length for _, length in block_stats))
    return block_stats[bisect_left(cumulative_lengths, cumulative_lengths[-1] / 2)][0]
