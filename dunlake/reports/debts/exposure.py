"""Debt exposure by age, debtor and amount within each product category."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, is_finite
from dunlake.kpis.category import with_categories
from dunlake.operators.combine import broadcast_if_small
from dunlake.operators.sketches import weighted_quantiles
from dunlake.periods import CUTOFF
from dunlake.reports.debts.ledger import build_debt_ledger
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.scratch import checkpoint

AGEING_LIMITS = (30, 60, 90, 180)
DEBT_SIZE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def overdue_labels(limits: Sequence[int]) -> list[str]:
    """Return bucket labels for the given upper bounds in days overdue, e.g. `not_due`, `1-30`, ..., `181+`."""
    range_labels = [
        f"{previous + 1}-{limit}" for previous, limit in zip((0, *limits), limits)
    ]
    return ["not_due", *range_labels, f"{limits[-1] + 1}+"]


def overdue_bucket(days_overdue: Column, limits: Sequence[int]) -> Column:
    """Return the zero-based bucket index into `overdue_labels`, or null if `days_overdue` is null."""
    bucket = F.when(days_overdue <= 0, 0)
    for index, limit in enumerate(limits, start=1):
        bucket = bucket.when(days_overdue <= limit, index)
    return bucket.when(days_overdue > limits[-1], len(limits) + 1)


def age_balances(
    deuda: DataFrame, pagos: DataFrame, productos: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate debts open as of `cutoff` by category and ageing bucket. Later and undated payments are ignored."""
    ledger = build_debt_ledger(
        deuda, pagos.filter(F.col("fecha_pago") <= cutoff), productos
    )
    bucket_index = overdue_bucket(
        F.datediff(F.lit(cutoff), "fecha_vencimiento"), AGEING_LIMITS
    )
    bucket_label = F.coalesce(
        F.get(F.lit(overdue_labels(AGEING_LIMITS)), bucket_index), F.lit("undated")
    )
    cents = F.col("cents")
    return (
        ledger.filter(F.col("balance_cents") > 0)
        .groupBy("categoria", bucket_label.alias("bucket"))
        .agg(
            F.count("*").alias("num_deudas"),
            F.count_distinct("customer_id").alias("num_clientes"),
            F.sum("balance_cents").alias("cents"),
        )
        .withColumn("saldo", from_cents(cents))
        .withColumn(
            "share_of_category",
            cents / F.sum(cents).over(Window.partitionBy("categoria")),
        )
        .drop("cents")
    )


def debt_aging_by_category(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Report open balances by product category and ageing bucket."""
    tables = open_portfolio(spark, source)
    return age_balances(tables.deuda, tables.pagos, tables.productos, cutoff)


def rank_top_debtors(ledger: DataFrame, top: int) -> DataFrame:
    """Return the `top` customers per category by open balance, breaking ties by ascending id.

    Spark also applies the rank limit before the shuffle, so a category's task receives at most `top` rows from
    each map task rather than all its debtors.
    """
    rank_window = Window.partitionBy("categoria").orderBy(
        F.desc("cents"), "customer_id"
    )
    return (
        ledger.filter(F.col("balance_cents") > 0)
        .groupBy("categoria", "customer_id")
        .agg(F.sum("balance_cents").alias("cents"), F.count("*").alias("num_deudas"))
        .withColumn("debtor_rank", F.row_number().over(rank_window))
        .filter(F.col("debtor_rank") <= top)
    )


def top_debtors_by_category(
    spark: SparkSession, source: str, top: int = 20
) -> DataFrame:
    """Report the customers with the largest open balance in each product category."""
    tables = open_portfolio(spark, source)
    top_debtors = checkpoint(
        rank_top_debtors(
            build_debt_ledger(tables.deuda, tables.pagos, tables.productos), top
        )
    )
    matched_customers = tables.clientes.join(
        broadcast_if_small(top_debtors), "customer_id", "semi"
    )
    customer_names = matched_customers.groupBy("customer_id").agg(
        F.min("nombre").alias("nombre")
    )
    return top_debtors.join(customer_names, "customer_id", "left").select(
        "categoria",
        "debtor_rank",
        "customer_id",
        "nombre",
        from_cents("cents").alias("saldo"),
        "num_deudas",
    )


def approx_debt_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of debt amounts per category, with at most 0.1% rank error.

    Debts are joined to products as in the category KPI, so a product listed twice gives its debts double weight.
    """
    tables = open_portfolio(spark, source)
    debts = with_categories(
        tables.deuda.filter(is_finite("monto_deuda")), tables.productos
    )
    quantiles = weighted_quantiles(
        debts, "categoria", "monto_deuda", "listings", DEBT_SIZE_PROBABILITIES
    )
    return quantiles.withColumnRenamed("monto_deuda", "approx_amount")
