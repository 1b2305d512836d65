"""Reconcile debt totals between the raw extract and the two Gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, to_cents, total
from dunlake.operators.cleaning import has_keys
from dunlake.operators.combine import union_by_name
from dunlake.sources.portfolio import open_portfolio
from dunlake.tables import DEUDA


def reconcile_debt(
    raw_debts_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return eight line items that reconcile the extract's debt total with each Gold table's, to the cent.

    raw - rejected = silver
    silver - unknown_customer + repeated_customer = kpi_cliente
    silver + repeated_product = kpi_deuda_categoria
    """
    is_valid = has_keys(DEUDA.required)
    cents = to_cents("monto_deuda")

    def aggregate_by_parent(parent_df: DataFrame, key: str) -> DataFrame:
        debts_df = raw_debts_df.select(
            key,
            F.when(is_valid, cents).alias("kept"),
            F.when(~is_valid, cents).alias("dropped"),
        )
        return (
            union_by_name(debts_df, parent_df.select(key, F.lit(1).alias("listing")))
            .groupBy(key)
            .agg(
                total("kept").alias("kept"),
                total("dropped").alias("dropped"),
                F.count("listing").alias("listings"),
            )
        )

    # Cast to decimal: a hot key's debt multiplied by its parent row count can overflow 64 bits.
    valid_cents = F.col("kept").cast("decimal(20,0)")
    parent_count = F.col("listings")
    duplicate_count = F.greatest(parent_count - 1, F.lit(0))
    customer_items_df = _sum_line_items(
        aggregate_by_parent(customers_df, "customer_id"),
        raw=valid_cents + F.col("dropped"),
        rejected=F.col("dropped"),
        silver=valid_cents,
        unknown_customer=F.when(parent_count == 0, valid_cents),
        repeated_customer=valid_cents * duplicate_count,
        kpi_cliente=valid_cents * parent_count,
    )
    product_items_df = _sum_line_items(
        aggregate_by_parent(products_df, "product_id"),
        repeated_product=valid_cents * duplicate_count,
        kpi_deuda_categoria=valid_cents * (duplicate_count + 1),
    )
    return union_by_name(customer_items_df, product_items_df)


def _sum_line_items(df: DataFrame, **cents_by_item: Column) -> DataFrame:
    totals = [
        from_cents(total(cents)).cast("double").alias(item)
        for item, cents in cents_by_item.items()
    ]
    return df.agg(*totals).unpivot([], list(cents_by_item), "item", "amount")


def gold_debt_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the debt extract's total with the totals of the two Gold tables, to the cent."""
    tables = open_portfolio(spark, source)
    return reconcile_debt(tables.raw(DEUDA), tables.clientes, tables.productos)
