"""Partition sizing and key skew detection based on row counts.

Adaptive query execution sizes partitions by compressed bytes. Narrow rows compress so well that a single task can
receive millions of them, and its sorts and hash tables then need gigabytes of memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target number of rows per task, regardless of table size.
TASK_ROWS = 500_000

_BUCKETS = 4096


@dataclass(frozen=True)
class KeyDistribution:
    """Key skew statistics for a table. `is_crowded` is true for hot keys and the few that share their hash buckets."""

    is_crowded: Column
    crowded_rows: int
    ordinary_rows: int


def measure_keys(df: DataFrame, keys: Sequence[str], hot_rows: int) -> KeyDistribution:
    """Count rows in a fixed number of hash buckets, flagging those over 1.1 times the median plus `hot_rows`.

    Counting by key would require memory and shuffle data for every distinct key.
    """
    # Cast the keys so that `is_crowded` also works on tables that store them as a different type.
    bucket = F.pmod(
        F.xxhash64(*[F.col(key).try_cast(df.schema[key].dataType) for key in keys]),
        F.lit(_BUCKETS),
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS)
    )
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > 1.1 * median_size + hot_rows
    ]
    num_skewed_rows = sum(bucket_sizes[bucket_id] for bucket_id in hot_buckets)
    return KeyDistribution(
        bucket.isin(hot_buckets),
        num_skewed_rows,
        sum(bucket_sizes.values()) - num_skewed_rows,
    )


def get_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for at most about `TASK_ROWS` rows each, with at least one partition per core."""
    return max(math.ceil(num_rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


def split_by_key(df: DataFrame, key: str, times_held: int = 1) -> list[DataFrame]:
    """Split a table that is cheap to scan into DataFrames with disjoint keys, to be aggregated separately.

    The first is repartitioned by key into partitions of bounded size, so groupings that include the key need no
    further shuffle. Hot keys, if any, form a second, unshuffled DataFrame so that map-side aggregation reduces them.
    The target rows per task are divided by `times_held`, the number of sorts or hash tables that will hold each row.
    """
    distribution = measure_keys(df, [key], hot_rows=TASK_ROWS // times_held // 5)
    num_partitions = get_num_partitions(
        df.sparkSession, distribution.ordinary_rows * times_held
    )
    normal_df = df.filter(~distribution.is_crowded).repartition(num_partitions, key)
    return (
        [normal_df, df.filter(distribution.is_crowded)]
        if distribution.crowded_rows
        else [normal_df]
    )
