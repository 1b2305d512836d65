"""Prioritized call list for collection agents."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents
from dunlake.operators.combine import MAX_BROADCAST_ROWS
from dunlake.operators.ordering import number_rows
from dunlake.periods import CUTOFF
from dunlake.reports.customers.totals import compute_customer_totals
from dunlake.sources.portfolio import open_portfolio


def find_uncontacted_debtors(
    clientes: DataFrame,
    deuda: DataFrame,
    pagos: DataFrame,
    gestiones: DataFrame,
    cutoff: date,
    quiet_days: int,
) -> DataFrame:
    """Return customers with an overdue debt, a positive balance and no contact in the `quiet_days` through `cutoff`."""
    contact_date = F.col("fecha_gestion")
    last_contact_date = F.col("ultima_gestion")
    totals = compute_customer_totals(
        clientes,
        deuda,
        pagos,
        gestiones,
        first_due=F.min("fecha_vencimiento"),
        ultima_gestion=F.max(F.when(contact_date <= cutoff, contact_date)),
    )
    no_recent_contact = last_contact_date.isNull() | (
        last_contact_date <= cutoff - timedelta(days=quiet_days)
    )
    is_overdue = (F.col("first_due") < cutoff) & (F.col("balance_cents") > 0)
    return totals.filter(is_overdue & no_recent_contact).select(
        "customer_id", "balance_cents", "ultima_gestion"
    )


def assign_agents_round_robin(debtors: DataFrame, gestores: DataFrame) -> DataFrame:
    """Rank debtors by balance and assign them round-robin to active agents in ascending id order."""
    ranked, _ = number_rows(
        debtors, [F.desc("balance_cents"), "customer_id"], "priority"
    )
    agents, num_agents = number_rows(
        gestores.filter("activo").select("gestor_id").distinct(), ["gestor_id"], "turn"
    )
    # Broadcast a small agent table to avoid join key skew. With many agents, the keys are evenly distributed.
    if num_agents <= MAX_BROADCAST_ROWS:
        agents = F.broadcast(agents)
    return (
        ranked.withColumn("turn", (F.col("priority") - 1) % max(num_agents, 1) + 1)
        .join(agents, "turn", "left")
        .withColumn("deuda_pendiente", from_cents("balance_cents"))
        .select(
            "customer_id", "deuda_pendiente", "ultima_gestion", "priority", "gestor_id"
        )
    )


def collection_worklist(
    spark: SparkSession, source: str, cutoff: date = CUTOFF, quiet_days: int = 30
) -> DataFrame:
    """Rank overdue customers with no recent contact and assign them to active agents."""
    tables = open_portfolio(spark, source)
    debtors = find_uncontacted_debtors(
        tables.clientes,
        tables.deuda,
        tables.pagos,
        tables.gestiones,
        cutoff,
        quiet_days,
    )
    return assign_agents_round_robin(debtors, tables.gestores)
