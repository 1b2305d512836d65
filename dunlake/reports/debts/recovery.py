"""Debt recovery rates, vintage curves and time to first payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, safe_divide
from dunlake.operators.subtotals import aggregate_with_subtotals
from dunlake.periods import CUTOFF, PERIOD_START, month_ends
from dunlake.reports.debts.ledger import (
    consolidate_debts,
    build_debt_ledger,
    with_category,
    with_cumulative_payments,
    with_payment_aggregates,
)
from dunlake.sources.portfolio import open_portfolio


def recovery_by_category_status(spark: SparkSession, source: str) -> DataFrame:
    """Report debt, payments and recovery rate by category and debt status, with all subtotals for drill-down."""
    tables = open_portfolio(spark, source)
    owed = F.sum("owed_cents")
    paid = F.sum("paid_cents")
    return aggregate_with_subtotals(
        build_debt_ledger(tables.deuda, tables.pagos, tables.productos),
        {"categoria": "categoria", "estado": "estado"},
        F.count("*").alias("num_deudas"),
        F.count_distinct("customer_id").alias("num_clientes"),
        from_cents(owed).alias("total_deuda"),
        from_cents(paid).alias("total_pagado"),
        safe_divide(paid, owed).alias("tasa_recuperacion"),
    )


def compute_vintage_curves(
    deuda: DataFrame, pagos: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Compute cumulative month-end payments per due-month cohort from `start` to `cutoff`, from its due month on."""
    snapshot_dates = month_ends(start, cutoff)
    first_month = start.replace(day=1)
    debts = consolidate_debts(deuda).filter(
        F.col("fecha_vencimiento").between(first_month, snapshot_dates[-1])
    )
    vintages = (
        with_cumulative_payments(debts, pagos, snapshot_dates)
        .groupBy(F.trunc("fecha_vencimiento", "month").alias("vintage"))
        .agg(
            F.count("*").alias("num_deudas"),
            F.sum("owed_cents").alias("owed_cents"),
            F.array(
                *[
                    F.sum(F.col("paid_by")[month])
                    for month in range(len(snapshot_dates))
                ]
            ).alias("paid_by"),
        )
    )
    vintage_index = F.months_between("vintage", F.lit(first_month)).cast("int")
    return (
        vintages.select("*", F.posexplode("paid_by").alias("month", "paid_cents"))
        .filter(F.col("month") >= vintage_index)
        .select(
            "vintage",
            (F.col("month") - vintage_index).alias("months_since"),
            "num_deudas",
            from_cents("owed_cents").alias("total_deuda"),
            from_cents("paid_cents").alias("paid_to_date"),
            safe_divide("paid_cents", "owed_cents").alias("tasa_recuperacion"),
        )
    )


def recovery_vintage_curves(
    spark: SparkSession, source: str, start: date = PERIOD_START, cutoff: date = CUTOFF
) -> DataFrame:
    """Report monthly cumulative recovery for each due-month cohort of debts."""
    tables = open_portfolio(spark, source)
    return compute_vintage_curves(tables.deuda, tables.pagos, start, cutoff)


def compute_survival_curves(
    deuda: DataFrame, pagos: DataFrame, productos: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Compute Kaplan-Meier curves for the days from due date to first payment, censored at `cutoff`.

    Debts are aggregated by duration first, so a category's window partition has at most one row per day of the period.
    """
    due_date = F.col("fecha_vencimiento")
    first_payment_date = F.col("first_paid")
    debts = consolidate_debts(deuda).filter(
        (F.col("owed_cents") > 0) & due_date.between(start, cutoff)
    )
    is_eligible_payment = (F.col("cents") > 0) & (F.col("fecha_pago") <= cutoff)
    debts = with_payment_aggregates(
        debts, pagos, first_paid=F.min(F.when(is_eligible_payment, F.col("fecha_pago")))
    )

    duration = F.greatest(
        F.datediff(F.coalesce(first_payment_date, F.lit(cutoff)), due_date), F.lit(0)
    )
    category_window = Window.partitionBy("categoria")
    at_risk = F.sum(F.col("num_paid") + F.col("num_censored")).over(
        category_window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(1 - F.col("num_paid") / F.col("at_risk")).over(
        category_window.orderBy("duration_days")
    )
    return (
        with_category(debts, productos)
        .groupBy("categoria", duration.alias("duration_days"))
        .agg(
            F.count(first_payment_date).alias("num_paid"),
            F.count_if(first_payment_date.isNull()).alias("num_censored"),
        )
        .select(
            "categoria",
            "duration_days",
            at_risk.alias("at_risk"),
            "num_paid",
            "num_censored",
        )
        .withColumn("share_unpaid", survival)
    )


def time_to_first_payment(
    spark: SparkSession, source: str, start: date = PERIOD_START, cutoff: date = CUTOFF
) -> DataFrame:
    """Report the share of debts with no payment yet, by category and days since the due date."""
    tables = open_portfolio(spark, source)
    return compute_survival_curves(
        tables.deuda, tables.pagos, tables.productos, start, cutoff
    )
