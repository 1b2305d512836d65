"""Debt-level ledger shared by all debt reports.

Silver rows are grouped by `debt_id`, summing the amounts and taking the minimum of every other attribute.
Payments are joined on `debt_id`, regardless of which customer made them. Amounts are stored in cents.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import (
    from_cents,
    or_zero,
    outstanding_balance,
    to_cents,
    total,
)
from dunlake.operators.combine import lookup
from dunlake.sources.portfolio import open_portfolio

_DEBT_ATTRIBUTES = ("customer_id", "product_id", "fecha_vencimiento", "estado")


def consolidate_debts(deuda: DataFrame) -> DataFrame:
    """Aggregate to one row per `debt_id`, with the total amount in `owed_cents`."""
    min_attributes = [F.min(name).alias(name) for name in _DEBT_ATTRIBUTES]
    return deuda.groupBy("debt_id").agg(
        *min_attributes, total(to_cents("monto_deuda")).alias("owed_cents")
    )


def with_category(debts: DataFrame, productos: DataFrame) -> DataFrame:
    """Add the minimum `categoria` of each debt's product, so duplicate products cause no join fan-out."""
    return lookup(
        debts,
        productos.groupBy("product_id").agg(F.min("categoria").alias("categoria")),
        "product_id",
    )


def with_payment_aggregates(
    debts: DataFrame, pagos: DataFrame, **agg_exprs: Column
) -> DataFrame:
    """Add per-debt payment aggregates, which are null for debts with no payments.

    Expressions in `agg_exprs` can reference the payment amount as `cents`.
    """
    payments_by_debt = pagos.withColumn("cents", to_cents("monto_pago")).groupBy(
        "debt_id"
    )
    return debts.join(
        payments_by_debt.agg(*[expr.alias(name) for name, expr in agg_exprs.items()]),
        "debt_id",
        "left",
    )


def with_balance(debts: DataFrame, pagos: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Add `paid_cents`, `balance_cents` and any additional `agg_exprs` (see `with_payment_aggregates`)."""
    return with_payment_aggregates(
        debts, pagos, paid_cents=F.sum("cents"), **agg_exprs
    ).withColumns(
        {
            "paid_cents": or_zero("paid_cents"),
            "balance_cents": outstanding_balance("owed_cents", "paid_cents"),
        }
    )


def with_cumulative_payments(
    debts: DataFrame, pagos: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Add `paid_by`, an array of cumulative cents paid as of each snapshot date. Undated payments are ignored.

    Each debt's history is stored in one fixed-width row, so it is shuffled once rather than once per date.
    """
    payment_date = F.col("fecha_pago")
    cents = F.col("cents")
    cumulative_paid = F.array(
        *[total(F.when(payment_date <= as_of, cents)) for as_of in snapshot_dates]
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), len(snapshot_dates))
    return with_payment_aggregates(debts, pagos, paid_by=cumulative_paid).withColumn(
        "paid_by", F.coalesce("paid_by", zeros)
    )


def build_debt_ledger(
    deuda: DataFrame, pagos: DataFrame, productos: DataFrame, **agg_exprs: Column
) -> DataFrame:
    """Return one row per debt with its category, balance and any additional payment aggregates in `agg_exprs`."""
    return with_category(
        with_balance(consolidate_debts(deuda), pagos, **agg_exprs), productos
    )


def debt_balances(spark: SparkSession, source: str) -> DataFrame:
    """Report each debt's amount, total paid, outstanding balance, category and last payment date."""
    tables = open_portfolio(spark, source)
    agg_exprs = {
        "num_pagos": F.count_distinct("payment_id"),
        "ultimo_pago": F.max("fecha_pago"),
    }
    return build_debt_ledger(
        tables.deuda, tables.pagos, tables.productos, **agg_exprs
    ).select(
        "debt_id",
        "customer_id",
        "product_id",
        "categoria",
        "fecha_vencimiento",
        "estado",
        from_cents("owed_cents").alias("monto_deuda"),
        from_cents("paid_cents").alias("total_pagado"),
        or_zero("num_pagos").alias("num_pagos"),
        "ultimo_pago",
        from_cents("balance_cents").alias("saldo"),
    )
