"""Single-pass approximate aggregations in which each map task shuffles a mergeable sketch instead of its rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlake.functions.expressions import double_array

_NUM_SHARDS = 128

# The rank error of a quantile is at most 1 / _ACCURACY + 0.5 / _GRID_POINTS of the group size.
_ACCURACY = 10_000
_GRID_POINTS = 1_000


def shard_key() -> Column:
    """Return a grouping key that shards the map tasks, so that no single task has to merge all their sketches."""
    return (F.spark_partition_id() % _NUM_SHARDS).alias("_shard")


def weighted_quantiles(
    df: DataFrame, key: str, value: str, weight: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute approximate quantiles of `value` per key, using the integer frequency weights in column `weight`.

    Returns `key`, `prob`, `num_values` (the exact weighted count) and `value`, always one observed for that key.

    Spark's sketch does not support weights, and replicating rows could inflate the data. Instead, rows of equal
    weight share a sketch, each sketch is queried at evenly spaced ranks, and these points are merged by weight.
    """
    ranks = double_array((i + 0.5) / _GRID_POINTS for i in range(_GRID_POINTS))
    grid_df = (
        df.groupBy(key, weight, shard_key())
        .agg(
            (F.count(value) * F.col(weight)).alias("mass"),
            F.percentile_approx(value, ranks, _ACCURACY).alias("grid"),
        )
        .select(key, "mass", F.explode("grid").alias(value))
    )
    key_window = Window.partitionBy(key)
    cumulative_df = grid_df.select(
        key,
        value,
        F.sum("mass").over(key_window.orderBy(value)).alias("mass_so_far"),
        F.sum("mass").over(key_window).alias("all_mass"),
    )
    return (
        cumulative_df.withColumn("prob", F.explode(double_array(probabilities)))
        .filter(F.col("mass_so_far") >= F.col("prob") * F.col("all_mass"))
        .groupBy(key, "prob")
        .agg(
            F.expr(f"max(all_mass) div {_GRID_POINTS}").alias("num_values"),
            F.min(value).alias(value),
        )
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find heavy hitters: all values in at least `share` of the non-null rows, and none below half that share.

    Returns the column, an `estimate` of each value's row count and the exact `total`. The error is less
    than a quarter of `share` times the total, regardless of row order: a Misra-Gries sketch with m
    counters has an error of at most 3.5 / m of the row count.
    """
    num_counters = F.lit(math.ceil(16 / share))
    num_candidates = F.lit(math.ceil(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), num_candidates)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(shard_key())
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit(column))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_k).alias(column, "estimate"), "total")
        .filter(F.col("estimate") >= F.col("total") * (0.75 * share))
    )
