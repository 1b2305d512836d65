"""Approximate contact reach metrics for dashboards, computed without shuffling customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.operators.sketches import frequent_values, shard_key
from dunlake.operators.subtotals import aggregate_with_subtotals
from dunlake.sources.portfolio import open_portfolio

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def estimate_reach(gestiones: DataFrame) -> DataFrame:
    """Count contacts and estimate distinct customers by month and channel.

    Subtotals are computed by merging the finest-grained sketches.
    """
    sketches = gestiones.groupBy(
        F.trunc("fecha_gestion", "month").alias("month_start"), "canal", shard_key()
    ).agg(
        F.count("*").alias("contacts"),
        F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
    )
    return aggregate_with_subtotals(
        sketches,
        {"month": "month_start", "canal": "canal"},
        F.sum("contacts").alias("num_gestiones"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_clientes"),
    )


def approx_customers_reached(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct customers contacted per month and channel, with subtotals."""
    return estimate_reach(open_portfolio(spark, source).gestiones)


def approx_most_contacted_customers(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Estimate which customers each account for at least `share` of all contacts."""
    heavy_hitters = frequent_values(
        open_portfolio(spark, source).gestiones, "customer_id", share
    )
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "approx_gestiones", "total": "total_gestiones"}
    )
