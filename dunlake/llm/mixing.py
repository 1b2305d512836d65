"""Mixing sources to target weights along a low-discrepancy schedule, with built-in expressions only.

Each source's documents are shuffled, laid end to end for as many epochs as its target needs, and cut into blocks of
equally many words. Slot `i` of the mix takes the point `i / golden ratio` modulo 1 through the cumulative weights to
a source, and a source's n-th slot gets its n-th block. Those points are spread so evenly that any stretch of the
mix, not only the whole, holds the sources in their proportions.

Only ids and sizes are shuffled. Running totals within a source are computed in range slices, so that a source of
any size is spread over all tasks. So are those across the sources, once there are too many of them for one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.money import total
from dunlake.llm.columns import has_words, word_count
from dunlake.operators.combine import broadcast_if_small, lookup
from dunlake.operators.ordering import MAX_GROUP_ROWS, SlicedWindows, Windows
from dunlake.sources.scratch import materialize_to_parquet

# The inverse of the golden ratio. In decimals, the points of trillions of slots are still told apart.
_GOLDEN_RATIO_STEP = Decimal("0.618033988749894848204587")

# Points find their source by an equi-join on this many cells of the unit interval.
_CELLS = 4096


@dataclass(frozen=True)
class Mix:
    """A mix of documents.

    Attributes:
        sizes: The result of `document_sizes`.
        targets: For each `source`, its `source_size` and `target` in words.
        pieces: The mix itself. In the order of `slot` and `place`, each row takes `n_words` words of a document,
            from its `first_word` (counted from 0), in some `epoch`. Slot numbers may have gaps.
        seed: What the order of the documents was drawn with.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame
    seed: int

    def taken(self) -> DataFrame:
        """For each input row: `doc_id`, `size`, `source_size`, `target`, the words `taken` of it, and `source`."""
        taken = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        rows = lookup(
            self.sizes.join(taken, "row", "left"),
            broadcast_if_small(self.targets),
            "source",
        )
        return rows.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Each row of `docs`, unchanged, as many times as the mix takes it.

        The one document in which a source reaches its target counts if half of it is taken. Rows that share their
        `doc_id` and `source` are repeated alike. A document can tell its own place in each epoch, so it only needs
        to learn where its source ends, and no text is shuffled.
        """
        half_taken = self.pieces.filter(
            2 * (F.col("first_word") + F.col("n_words")) >= F.col("size")
        )
        ends = materialize_to_parquet(
            half_taken.groupBy("source").agg(
                F.max(F.struct("epoch", "lot")).alias("end")
            )
        )
        keyed = docs.filter(has_words("text")).select(
            "doc_id", "source", F.struct("*").alias("document")
        )
        times = F.col("end.epoch") + (
            _epoch_sort_key(self.seed, "end.epoch") <= F.col("end.lot")
        ).cast("int")
        chosen = lookup(keyed, broadcast_if_small(ends), "source", "inner")
        return chosen.select(F.inline(F.array_repeat("document", times.cast("int"))))


def document_sizes(docs: DataFrame) -> DataFrame:
    """For each row: a `row` number, `doc_id`, `source` and `size`, the words between ASCII white space in `text`."""
    row = F.monotonically_increasing_id().alias("row")
    return materialize_to_parquet(
        docs.select(row, "doc_id", "source", word_count("text").alias("size"))
    )


def cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give the sources, in order of code points and null last, the weights of a repeating pattern."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumns({"unnamed": F.isnull("source"), "one": F.lit(1)})
    )
    weight = F.lit(list(map(float, pattern)))[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    ranked = _with_running_totals(
        materialize_to_parquet(sources), ["unnamed", "source"], rank="one"
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Share `budget` times all words among the sources by their `weight`, and fill each share to the nearest word.

    No target exceeds `max_epochs` times its source's size; the excess goes to the other sources by weight. A null
    source is a source like any other. One without a positive weight gets nothing, and repeated weights add up.
    Null and blank texts are never taken. Every row is a document of its own, whatever its id. An empty table gives
    an empty mix. The mix depends on the rows and the seed, not on their order or partitions.
    """
    targets = _allocate_budget(sizes, weights, budget, max_epochs)
    quotas = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    blocks = _build_shuffled_blocks(sizes, quotas, block_words, seed)
    slots = _schedule_blocks(quotas, block_words)
    return Mix(
        sizes, targets, lookup(blocks, slots, ["source", "block"], "inner"), seed
    )


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Share the budget in one step.

    Sources fill up in the order of their cap per weight. Each in turn supposes that just those before it are full,
    which gives the words per weight left for the rest. A wrong supposition gives too few, so the most is right.
    """
    positive = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive,
        "source",
    )
    cap = F.when(
        F.col("weight").isNotNull(), F.col("source_size") * max_epochs
    ).otherwise(0)
    sources = materialize_to_parquet(
        sources.withColumns({"cap": cap, "full_at": cap / F.col("weight")})
    )
    all_words, all_weights = sources.agg(total("source_size"), total("weight")).first()

    filled = _with_running_totals(
        sources, ["full_at", "source"], caps="cap", weights="weight"
    )
    words_left = budget * all_words - (F.col("caps") - F.col("cap"))
    weight_left = F.greatest(all_weights - F.col("weights"), F.lit(0.0)) + F.col(
        "weight"
    )
    level = filled.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _with_running_totals(
    sources: DataFrame, order: Sequence[str], **totals: str
) -> DataFrame:
    """Add the running totals of some columns, under new names, to a stored table with one row per source."""
    windows = Windows() if sources.count() <= MAX_GROUP_ROWS else SlicedWindows()
    for name, value in totals.items():
        sources = windows.running_total(sources, [], order, value, name)
    return sources


def _build_shuffled_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """The pieces of documents that make up each `block` of each source, up to the source's quota."""
    usable = lookup(
        sizes.filter("size > 0"), broadcast_if_small(quotas), "source", "inner"
    )
    epochs = F.sequence(
        F.lit(0), _integer_divide(F.col("quota") - 1, F.col("source_size"))
    )
    dealt = usable.select(
        "row", "doc_id", "source", "size", "quota", F.explode(epochs).alias("epoch")
    )
    dealt = dealt.withColumn("lot", _epoch_sort_key(seed, "epoch"))
    placed = SlicedWindows().running_total(
        dealt, ["source"], ["epoch", "lot", "doc_id", "size", "row"], "size", "end"
    )

    start = F.col("end") - F.col("size")
    end = F.least("end", "quota")
    blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    first = F.greatest(start, block_start)
    last = F.least(end, block_start + block_words)
    cut = placed.filter(start < end).withColumn("block", F.explode(blocks))
    extents = {
        "place": first - block_start,
        "first_word": first - start,
        "n_words": last - first,
    }
    return cut.withColumns(extents).select(
        "source", "block", "row", "doc_id", "size", "epoch", "lot", *extents
    )


def _schedule_blocks(quotas: DataFrame, block_words: int) -> DataFrame:
    """The `slot` of each `block` of each source."""
    needs = quotas.select(
        "source", (_integer_divide(F.col("quota") - 1, block_words) + 1).alias("blocks")
    )
    blocks = needs.agg(total("blocks")).first()[0]
    cell_width = blocks // _CELLS + 1
    low = F.col("high") - F.col("blocks")
    high = F.col("high")
    shares = _with_running_totals(needs, ["source"], high="blocks")
    cells = shares.withColumn(
        "cell",
        F.explode(
            F.sequence(
                _integer_divide(low, cell_width), _integer_divide(high - 1, cell_width)
            )
        ),
    )

    # No gap between n golden-ratio points reaches 2 / n. With twice as many points as blocks, every source so gets
    # at least the slots it needs, and its later ones stay empty.
    point = F.floor(
        F.col("id").cast("decimal(13)")
        * F.lit(_GOLDEN_RATIO_STEP)
        % 1
        * F.lit(blocks).cast("decimal(13)")
    )
    points = quotas.sparkSession.range(2 * blocks).select(
        F.col("id").alias("slot"), point.cast("long").alias("point")
    )
    located = points.withColumn(
        "cell", _integer_divide(F.col("point"), cell_width)
    ).join(broadcast_if_small(cells), "cell")
    owned = located.filter(F.col("point").between(low, high - 1)).select(
        "source", "slot", "blocks"
    )
    ranked = SlicedWindows().running_total(
        owned.withColumn("one", F.lit(1)), ["source"], ["slot"], "one", "rank"
    )
    return ranked.filter("rank <= blocks").select(
        "source", (F.col("rank") - 1).alias("block"), "slot"
    )


def _epoch_sort_key(seed: int, epoch: str) -> Column:
    """What orders a source's documents within an epoch."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def _integer_divide(whole: Column, by: Column | int) -> Column:
    return F.call_function("div", whole.cast("long"), F.lit(by).cast("long"))
