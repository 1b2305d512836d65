"""Finding benchmark items inside documents by MinHash containment search, with built-in expressions only.

The Jaccard similarity of a short item and a long document is near zero even if the one is wholly inside the other.
So the search estimates containment instead. An item's MinHash signature is its k smallest shingle hashes, a random
sample of its shingles, and the share of them that a document has estimates the share of the item that it holds.
A document needs to offer only its hashes up to the largest one in any signature.

Items are partitioned by size, and each partition gets the shortest signature with which a contained item of its
sizes still shows two hits. For short items that is certain, and for the others all but certain. Pairs with enough
hits are then verified on their exact shingles, for which a document is read once however many items it holds.

Words are lower-cased runs of letters and digits, so changes of case, punctuation and layout hide nothing. In scripts
that are written without spaces, each character is a word. An item with fewer words than a shingle is one shingle,
and the documents then offer their runs of that many words too.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.llm.columns import bind, null_to_empty
from dunlake.operators.combine import broadcast_if_small, lookup
from dunlake.sources.scratch import Workspace, materialize_to_parquet

# The most shingles that the items of each size partition have.
PARTITION_SIZES = (4, 9, 14, 19, 29, 44, 64, 128, 512, 1 << 31)

# Signature values, of 24 bytes each, that may be broadcast. Beyond that, the documents' hashes are shuffled.
MAX_BROADCAST_VALUES = 2_000_000

# The hits that make a candidate, and the chance that an item exactly at the threshold shows fewer.
_MIN_SIGNATURE_HITS = 2
_MAX_FALSE_NEGATIVE_RATE = 1e-9

# What tells documents apart. Different texts may share an id, or have none.
_DOCUMENT_KEYS = ("doc_id", "digest")

# Scripts without spaces, and the signs for long and voiced kana, which belong to no script.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}ーｰﾞﾟ"

# A run in any other script, or else one character with its marks. ASCII stands first to spare it the script lookups.
_WORD_PATTERN = (
    r"[a-z0-9[\p{L}\p{M}\p{N}&&[^" + _UNSPACED_SCRIPTS + r"]]]+|[\p{L}\p{M}\p{N}]\p{M}*"
)


@dataclass(frozen=True)
class ContainmentConfig:
    """A document contains an item if it has at least `percent` of the item's distinct `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the containment must be from 1 to 100 percent."
            )

    def signature_length(self, size: int) -> int:
        """The fewest MinHash values that find contained items of up to `size` shingles, by the hypergeometric tail."""
        absent = size * (100 - self.percent) // 100

        def missed(length: int) -> float:
            ways = sum(
                math.comb(size - absent, hits) * math.comb(absent, length - hits)
                for hits in range(_MIN_SIGNATURE_HITS)
            )
            return ways / math.comb(size, length)

        return next(
            length
            for length in count(_MIN_SIGNATURE_HITS)
            if length >= size or missed(length) <= _MAX_FALSE_NEGATIVE_RATE
        )


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Pair documents (`doc_id`, `text`) with the items (`item_id`, `text`) in them, and give the exact `containment`.

    An item with fewer words than a shingle is found where all of them stand in a row, however common that is. A text
    that is null or has no words matches nothing. Items with the same shingles are reported once, under their smallest
    id. Rows that share a `doc_id`, even a null one, are reported together by the best of them. Other columns are
    ignored. If either table is empty, so is the result.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    with Workspace(docs.sparkSession) as work:
        sized = items.select(
            "item_id",
            "text",
            F.least(F.size(words), F.lit(containment.words)).alias("width"),
        )
        own_shingles = F.sort_array(
            F.array_distinct(_build_shingles(words, [F.col("width")]))
        )
        sets = sized.filter("width > 0").withColumn("shingles", own_shingles)
        distinct = sets.groupBy("shingles", "width").agg(
            F.min("item_id").alias("item_id")
        )
        known = work.table(distinct.withColumn("item", F.monotonically_increasing_id()))
        shingles = _build_shingles(
            words, known.agg(F.collect_set("width")).first()[0] or [containment.words]
        )
        signatures = work.table(_build_signatures(known, containment))
        ceiling = signatures.agg(F.max("hash")).first()[0]

        sketches = _explode_and_hash_shingles(texts, shingles, *_DOCUMENT_KEYS).filter(
            F.col("hash") <= F.lit(ceiling)
        )
        hits = sketches.join(broadcast_if_small(signatures, broadcast_values), "hash")
        tallies = hits.groupBy(*_DOCUMENT_KEYS, "item", "needed").agg(
            F.size(F.collect_set("hash")).alias("hits")
        )
        candidates = work.table(
            tallies.filter("hits >= needed").select(*_DOCUMENT_KEYS, "item")
        )

        compared = _count_shared_shingles(
            texts, shingles, known, candidates, broadcast_values, work
        )
        verified = compared.filter(
            F.col("shared") * 100.0 >= F.col("size") * float(containment.percent)
        )
        best = F.max(F.col("shared") / F.col("size")).alias("containment")
        return materialize_to_parquet(
            verified.groupBy("doc_id", "item", "item_id").agg(best).drop("item")
        )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """For each row: `doc_id`, whether it is `contaminated`, and the highest `containment` of an item in it, else 0."""
    best = (
        find_contained_items(docs, items, containment)
        .groupBy("doc_id")
        .agg(F.max("containment").alias("best"))
    )
    return lookup(docs.select("doc_id"), best, "doc_id").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """The rows, unchanged, under whose `doc_id` no item was found."""
    leaks = broadcast_if_small(
        find_contained_items(docs, items, containment).select("doc_id")
    )
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "anti")


def _build_shingles(words: Column, widths: Iterable[Column | int]) -> Column:
    def windows(words: Column, width: Column | int) -> Column:
        firsts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
        return F.transform(
            firsts, lambda _, place: F.array_join(F.slice(words, place + 1, width), " ")
        )

    return bind(
        words, lambda bound: F.concat(*(windows(bound, width) for width in widths))
    )


def _explode_and_hash_shingles(
    rows: DataFrame, shingles: Column | str, *columns: str
) -> DataFrame:
    """One row for each `shingle`, with its `hash` and these columns."""
    return rows.select(*columns, F.explode(shingles).alias("shingle")).withColumn(
        "hash", F.xxhash64("shingle")
    )


def _count_shared_shingles(
    texts: DataFrame,
    shingles: Column,
    items: DataFrame,
    candidates: DataFrame,
    broadcast_values: int,
    work: Workspace,
) -> DataFrame:
    """For each candidate pair, the item's `size` and how many of its shingles are `shared` with the document.

    Hashes only thin out the texts and shingles that go on. What counts is equality of the shingles themselves.
    """
    in_question = items.join(candidates.select("item").distinct(), "item", "semi")
    hashes = work.table(
        _explode_and_hash_shingles(in_question, "shingles").select("hash").distinct()
    )
    digests = work.table(candidates.select("digest").distinct())
    suspects = texts.join(
        broadcast_if_small(digests, broadcast_values), "digest", "semi"
    )
    held = _explode_and_hash_shingles(suspects, shingles, *_DOCUMENT_KEYS).join(
        broadcast_if_small(hashes, broadcast_values), "hash", "semi"
    )

    pair = (*_DOCUMENT_KEYS, "item", "item_id", "size")
    pairs = lookup(
        candidates, items.withColumn("size", F.size("shingles")), "item", "inner"
    )
    found = lookup(
        _explode_and_hash_shingles(pairs, "shingles", *pair),
        held,
        [*_DOCUMENT_KEYS, "shingle"],
        "semi",
    )
    return found.groupBy(*pair).agg(F.count("*").alias("shared"))


def _build_signatures(items: DataFrame, containment: ContainmentConfig) -> DataFrame:
    """One row per `item` and `hash` of its signature, with the hits that the item needs."""
    size = F.size("shingles").cast("long")
    length = F.coalesce(
        *(
            F.when(size <= most, containment.signature_length(most))
            for most in PARTITION_SIZES
        )
    )
    signature = F.slice(
        F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle))),
        1,
        length,
    )
    needed = F.least(
        F.lit(_MIN_SIGNATURE_HITS), F.ceil(size * containment.percent / 100)
    )
    return items.select(
        "item", needed.alias("needed"), F.explode(signature).alias("hash")
    )
