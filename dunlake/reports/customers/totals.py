"""Per-customer totals in exact cents, shared by the customer reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.money import to_cents, total
from dunlake.operators.combine import union_by_name


def union_debts_and_payments(deuda: DataFrame, pagos: DataFrame) -> DataFrame:
    """Union debt rows (`owed_cents`, `fecha_vencimiento`) with payment rows (`paid_cents`, `fecha_pago`)."""
    return union_by_name(
        deuda.select(
            "customer_id",
            to_cents("monto_deuda").alias("owed_cents"),
            "fecha_vencimiento",
        ),
        pagos.select(
            "customer_id", to_cents("monto_pago").alias("paid_cents"), "fecha_pago"
        ),
    )


def compute_customer_totals(
    clientes: DataFrame,
    deuda: DataFrame,
    pagos: DataFrame,
    gestiones: DataFrame | None = None,
    **agg_exprs: Column,
) -> DataFrame:
    """Compute `owed_cents`, `paid_cents` and `balance_cents` per `customer_id` in `clientes`, in a single shuffle.

    Adds `num_gestiones` if `gestiones` is provided. Additional aggregations in `agg_exprs` can reference the date
    columns of the fact tables.
    """
    facts = [
        clientes.select("customer_id", F.lit(True).alias("known")),
        union_debts_and_payments(deuda, pagos),
    ]
    if gestiones is not None:
        facts.append(
            gestiones.select(
                "customer_id", F.lit(True).alias("contact"), "fecha_gestion"
            )
        )
        agg_exprs["num_gestiones"] = F.count("contact")
    return (
        union_by_name(*facts)
        .groupBy("customer_id")
        .agg(
            F.bool_or("known").alias("known"),
            total("owed_cents").alias("owed_cents"),
            total("paid_cents").alias("paid_cents"),
            (total("owed_cents") - total("paid_cents")).alias("balance_cents"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
        .filter("known")
        .drop("known")
    )
