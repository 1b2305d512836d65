"""Debt KPIs by product category.

Each debt row joins to every catalogue row for its product, so a product listed twice doubles its debt amounts
but not its distinct debt count. Debts with a null or unknown product are grouped under a null category.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.operators.combine import lookup
from dunlake.sources.portfolio import open_portfolio

LeftJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def with_categories(
    deuda: DataFrame, productos: DataFrame, join_fn: LeftJoin = lookup
) -> DataFrame:
    """Enrich debts with `categoria` and `listings`, the number of debt-product pairs each row represents.

    Pre-aggregating duplicate products avoids join fan-out when a frequently referenced product has many
    catalogue rows. Streaming callers supply their own `join_fn`.
    """
    listing_counts = productos.groupBy("product_id", "categoria").agg(
        F.count("*").alias("listings")
    )
    return join_fn(deuda, listing_counts, "product_id").withColumn(
        "listings", F.coalesce("listings", F.lit(1))
    )


def category_kpis(deuda: DataFrame, productos: DataFrame) -> DataFrame:
    """Build the category Gold table from Silver: total debt and distinct debt count per category."""
    total_debt = F.sum(F.col("monto_deuda") * F.col("listings")).alias(
        "total_deuda_categoria"
    )
    debt_count = F.count_distinct("debt_id").alias("num_deudas_categoria")
    return (
        with_categories(deuda, productos)
        .groupBy("categoria")
        .agg(total_debt, debt_count)
    )


def join_debt_product(spark: SparkSession, source: str) -> DataFrame:
    """Join each debt to its product name and category to show the detail rows for the category KPI."""
    tables = open_portfolio(spark, source)
    return tables.deuda.join(tables.productos, "product_id", "left")
