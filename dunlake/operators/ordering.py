"""Row numbers, running totals, lag and forward fill, including over groups too large for one task.

A window function sends each window partition to a single task, which is fastest for normal-sized groups.
Oversized groups are first range-partitioned into slices of similar size. Each slice is computed independently,
then adjusted by a carry-over value from the preceding slices. There is at most one carry-over row per slice
regardless of data size, so these rows can be broadcast.

Slice boundaries come from sampling. The sliced rows are checkpointed so that every consumer, and every
retried task, sees the same boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dunlake.functions.money import or_zero, total
from dunlake.operators.combine import MAX_BROADCAST_ROWS, lookup
from dunlake.operators.spreading import get_num_partitions
from dunlake.sources.records import from_records
from dunlake.sources.scratch import checkpoint

# Groups with more rows than this are range-partitioned into slices.
MAX_GROUP_ROWS = 100_000

_SLICE_COLUMN = "_slice"

# `monotonically_increasing_id` stores the row index within the partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

ColumnNames = Sequence[str]


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number, sorted by `order`, as column `name`. Also returns the row count."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced = checkpoint(
        sorted_df.withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), name: local_row_number}
        )
    )

    slice_sizes = dict(sorted(sliced.groupBy(_SLICE_COLUMN).count().collect()))
    slice_offsets = zip(slice_sizes, accumulate(slice_sizes.values(), initial=0))
    offsets_df = from_records(
        df.sparkSession, slice_offsets, f"{_SLICE_COLUMN} int, _offset long"
    )
    numbered = sliced.join(F.broadcast(offsets_df), _SLICE_COLUMN).withColumn(
        name, F.col(name) + F.col("_offset")
    )
    return numbered.drop(_SLICE_COLUMN, "_offset"), sum(slice_sizes.values())


class Windows:
    """Window functions for groups that each fit in one task.

    Groups are defined by `keys`. `order` sorts ascending, nulls first, and must be unique within a group.
    """

    def running_total(
        self,
        df: DataFrame,
        keys: ColumnNames,
        order: ColumnNames,
        value: str,
        name: str,
    ) -> DataFrame:
        """Add column `name` with the cumulative sum of `value` within each group, including the current row."""
        return df.withColumn(
            name, or_zero(F.sum(value).over(_cumulative_window(keys, order)))
        )

    def with_previous(
        self, df: DataFrame, keys: ColumnNames, order: ColumnNames, name: str
    ) -> DataFrame:
        """Add column `name` with a struct of the previous row's `order` columns; null for a group's first row."""
        return df.withColumn(
            name,
            F.lag(F.struct(*order)).over(Window.partitionBy(*keys).orderBy(*order)),
        )

    def forward_fill(
        self, df: DataFrame, keys: ColumnNames, order: ColumnNames, columns: ColumnNames
    ) -> DataFrame:
        """Replace each null in `columns` with the last preceding non-null value in its group."""
        return df.withColumns(
            {
                name: _last_non_null(name).over(_cumulative_window(keys, order))
                for name in columns
            }
        )


class SlicedWindows(Windows):
    """Window functions for groups of any size. If `num_slices` is omitted, the session sets the slice count."""

    def __init__(self, num_slices: int | None = None) -> None:
        self._num_slices = num_slices

    def running_total(
        self,
        df: DataFrame,
        keys: ColumnNames,
        order: ColumnNames,
        value: str,
        name: str,
    ) -> DataFrame:
        slices = _Slices(df, keys, order, self._num_slices)
        partial_df = super().running_total(
            slices.in_tasks(), slices.parts, order, value, name
        )
        joined_df = slices.with_carry(partial_df, {"_carry": F.sum(value)}, F.sum)
        return joined_df.withColumn(name, F.col(name) + or_zero("_carry")).drop(
            "_carry"
        )

    def with_previous(
        self, df: DataFrame, keys: ColumnNames, order: ColumnNames, name: str
    ) -> DataFrame:
        slices = _Slices(df, keys, order, self._num_slices)
        partial_df = super().with_previous(slices.in_tasks(), slices.parts, order, name)
        joined_df = slices.with_carry(
            partial_df, {"_carry": F.max(F.struct(*order))}, F.last
        )
        return joined_df.withColumn(name, F.coalesce(name, "_carry")).drop("_carry")

    def forward_fill(
        self, df: DataFrame, keys: ColumnNames, order: ColumnNames, columns: ColumnNames
    ) -> DataFrame:
        slices = _Slices(df, keys, order, self._num_slices)
        partial_df = super().forward_fill(
            slices.in_tasks(), slices.parts, order, columns
        )
        aggs = {
            f"_carry_{name}": F.max_by(
                name, F.when(F.col(name).isNotNull(), F.struct(*order))
            )
            for name in columns
        }
        joined_df = slices.with_carry(partial_df, aggs, _last_non_null)
        return joined_df.withColumns(
            {name: F.coalesce(name, carry) for name, carry in zip(columns, aggs)}
        ).drop(*aggs)


def apply_skew_aware_windows(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Windows], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply a transform that processes each `key` independently, choosing the window strategy by group size.

    Normal-sized groups are shuffled once by key, and every step of `transform` reuses that partitioning. Only
    groups larger than `max_group_rows` incur the cost of slicing. Both paths scale partitions with row count.
    """
    size = F.col("count")
    is_oversized = F.col("_oversized")
    group_counts = (
        df.groupBy(key).count().withColumn("_oversized", size > max_group_rows)
    )
    # One row per oversized group, plus one row for all other groups combined.
    grouped = group_counts.groupBy(
        is_oversized, F.when(is_oversized, F.col(key)).alias(key)
    )
    size_summary = checkpoint(grouped.agg(F.sum(size).alias("count")))
    num_oversized_groups, num_oversized_rows, num_normal_rows = size_summary.agg(
        F.count_if(is_oversized),
        total(F.when(is_oversized, size)),
        total(F.when(~is_oversized, size)),
    ).first()

    num_partitions = get_num_partitions(df.sparkSession, num_normal_rows)
    if not num_oversized_groups:
        return transform(df.repartition(num_partitions, key), Windows())
    oversized_keys = size_summary.filter(is_oversized).select(key)
    if num_oversized_groups <= MAX_BROADCAST_ROWS:
        oversized_keys = F.broadcast(oversized_keys)
    normal_df = transform(
        lookup(df, oversized_keys, key, "anti").repartition(num_partitions, key),
        Windows(),
    )
    sliced_windows = SlicedWindows(
        get_num_partitions(df.sparkSession, num_oversized_rows)
    )
    return normal_df.unionByName(
        transform(lookup(df, oversized_keys, key, "semi"), sliced_windows)
    )


class _Slices:
    """Ordered groups, range-partitioned into slices. `parts` lists the group keys plus the slice ID column."""

    def __init__(
        self, df: DataFrame, keys: ColumnNames, order: ColumnNames, count: int | None
    ) -> None:
        self._keys = keys
        self._count = count
        self.parts = [*keys, _SLICE_COLUMN]
        partitioned_df = (
            df.repartitionByRange(count, *keys, *order)
            if count
            else df.repartitionByRange(*keys, *order)
        )
        self.rows = checkpoint(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def in_tasks(self) -> DataFrame:
        """Return the input for a window over `parts`. With a slice count, each slice gets its own uncoalesced task."""
        return (
            self.rows.repartitionById(self._count, _SLICE_COLUMN)
            if self._count
            else self.rows
        )

    def with_carry(
        self,
        df: DataFrame,
        aggs: Mapping[str, Column],
        merge_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate by group and slice, then join `df` to the merged aggregates of its group's preceding slices."""
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = (
            self.rows.groupBy(*self.parts)
            .agg(*[expr.alias(name) for name, expr in aggs.items()])
            .select(
                *self.parts,
                *[merge_fn(name).over(preceding_window).alias(name) for name in aggs],
                F.lag(_SLICE_COLUMN).over(slice_window).isNotNull().alias("_continued"),
            )
            .filter("_continued")
            .drop("_continued")
        )
        return lookup(df, F.broadcast(carry_df), self.parts).drop(_SLICE_COLUMN)


def _cumulative_window(keys: ColumnNames, order: ColumnNames) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)
