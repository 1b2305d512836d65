"""Account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, total
from dunlake.reports.customers.totals import union_debts_and_payments
from dunlake.sources.portfolio import open_portfolio


def compute_running_balances(deuda: DataFrame, pagos: DataFrame) -> DataFrame:
    """Compute each customer's daily charges, payments and running balance. Undated rows form one opening row.

    Rows are aggregated by day first, so each window partition has one row per date, even for a high-volume account.
    """
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_debts_and_payments(deuda, pagos)
        .groupBy(
            "customer_id", F.coalesce("fecha_vencimiento", "fecha_pago").alias("fecha")
        )
        .agg(
            total("owed_cents").alias("owed_cents"),
            total("paid_cents").alias("paid_cents"),
        )
        .select(
            "customer_id",
            "fecha",
            from_cents("owed_cents").alias("charged"),
            from_cents("paid_cents").alias("paid"),
            from_cents(
                F.sum(F.col("owed_cents") - F.col("paid_cents")).over(running_window)
            ).alias("balance"),
        )
    )


def customer_running_balance(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's closing balance on every due date and payment date."""
    tables = open_portfolio(spark, source)
    return compute_running_balances(tables.deuda, tables.pagos)
