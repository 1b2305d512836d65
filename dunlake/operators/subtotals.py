"""Two-dimensional cube aggregation with subtotals and a grand total."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_with_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], *metrics: Column
) -> DataFrame:
    """Aggregate by both dimensions, by each dimension alone, and overall.

    `dimensions` maps each single-dimension scope name to its column. The first output column, `scope`,
    is `both`, one of those names, or `all`; it distinguishes a subtotal from a group whose value is null.
    """
    first_scope, second_scope = dimensions
    scope = F.get(
        F.lit(["both", first_scope, second_scope, "all"]), F.grouping_id().cast("int")
    )
    cube_df = df.cube(*dimensions.values()).agg(*metrics, scope.alias("scope"))
    return cube_df.select("scope", *cube_df.columns[:-1])
