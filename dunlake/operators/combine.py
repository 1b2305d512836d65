"""Skew-resistant joins and unions that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum measured row count at which a narrow table may be broadcast.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, cheap-to-read table and add a broadcast hint if it is small. Otherwise its joins shuffle."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def hint_hash_join(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow table with one row per key and add a hash join hint, to avoid sorting the other side.

    A small table is broadcast. A larger one is shuffled, and each task builds a hash table from its partition.
    """
    return rows.hint("broadcast" if rows.count() <= max_rows else "shuffle_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Unioning fact tables and aggregating once replaces a chain of outer joins with a single shuffle, and
    map-side aggregation reduces a hot key before it is shuffled.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(key: str, *dfs: DataFrame) -> DataFrame:
    """Return the full outer join of DataFrames that each have one row per key."""
    union_df = union_by_name(*dfs)
    agg_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in union_df.columns
        if name != key
    ]
    return union_df.groupBy(key).agg(*agg_exprs)


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a table with one or a few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. After
    `groupBy(keys)`, a plain join reuses that partitioning, and the hot key stays in one task. A null-safe
    condition forces a new shuffle on each side, so skew handling applies. Spark still broadcasts `other`
    if its measured size is small. `where` is an additional join condition.
    """
    aliases = {
        key: f"_other_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, right_id_col: str, block_size: int
) -> DataFrame:
    """Salted many-to-many inner join on `key`. Both sides need a `size` column with the key's row count in `right`.

    Adaptive query execution detects skew from the input size, which here can be tiny relative to the output. So each key's
    right rows are salted into blocks of about `block_size`, left rows are replicated per block, and the join uses key and block.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    salted_df = right.withColumn(
        "_block", F.pmod(F.xxhash64(right_id_col), num_blocks)
    ).drop("size")
    replicated_df = left.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).drop("size")
    return replicated_df.join(salted_df, [key, "_block"]).drop("_block")


def join_nearest_day(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: Sequence[str],
    day: str,
    event_day: str,
    direction: Literal["before", "after"],
    within_days: int,
) -> DataFrame:
    """As-of join each row to the nearest event for its key, on the same day or up to `within_days` away in `direction`.

    Unmatched rows get nulls, and key comparison is null-safe. `events` must have one row per key and
    non-null `event_day`, so the window partition size is bounded by the date range. Each event is assigned the
    interval of days for which it is the nearest, then equi-joined to the rows on key and date bucket, which
    distributes a hot key across buckets.
    """
    window = Window.partitionBy(*keys).orderBy(event_day)
    epoch_day = F.unix_date(event_day)
    if direction == "before":
        start = epoch_day
        end = F.least(epoch_day + within_days, F.lead(epoch_day).over(window) - 1)
    else:
        start = F.greatest(epoch_day - within_days, F.lag(epoch_day).over(window) + 1)
        end = epoch_day

    bucket_days = within_days + 1
    buckets = F.sequence(
        F.floor(F.col("_first") / bucket_days), F.floor(F.col("_last") / bucket_days)
    )
    intervals = events.withColumns({"_first": start, "_last": end}).withColumn(
        "_block", F.explode(buckets)
    )
    bucketed_df = rows.withColumn("_block", F.floor(F.unix_date(day) / bucket_days))
    in_interval = F.unix_date(day).between(F.col("_first"), F.col("_last"))
    return lookup(bucketed_df, intervals, [*keys, "_block"], where=in_interval).drop(
        "_block", "_first", "_last"
    )
