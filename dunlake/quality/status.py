"""Data quality check for debt statuses that are inconsistent with payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.expressions import with_pushdown_barrier
from dunlake.functions.money import from_cents
from dunlake.functions.text import fold_text
from dunlake.periods import CUTOFF
from dunlake.reports.debts.ledger import consolidate_debts, with_balance
from dunlake.sources.portfolio import open_portfolio

# Source system status codes, grouped by meaning and with accents removed.
PAID_OFF_STATUSES = ("CANCELADA",)
NOT_YET_DUE_STATUSES = ("POR VENCER",)
IN_ARREARS_STATUSES = ("EN MORA", "VIA JUDICIAL", "CASTIGADA")
RESCHEDULED_STATUSES = ("REFINANCIADA",)

_OPEN_STATUSES = NOT_YET_DUE_STATUSES + IN_ARREARS_STATUSES + RESCHEDULED_STATUSES


def find_inconsistent_statuses(
    deuda: DataFrame, pagos: DataFrame, cutoff: date
) -> DataFrame:
    """Return debts whose status conflicts with their balance or due date, with the reason in `finding`.

    Only debts with a positive amount are checked. Input rows are deduplicated, and all payments that reference a debt
    are included, even undated ones. Statuses are compared without accents and tabs. Null or unrecognized statuses
    are also reported.
    """
    ledger = with_balance(consolidate_debts(deuda.distinct()), pagos.distinct()).filter(
        F.col("owed_cents") > 0
    )
    ledger = ledger.withColumn(
        "claim", with_pushdown_barrier(fold_text(F.col("estado")))
    )
    status = F.col("claim")
    is_open = F.col("balance_cents") > 0
    finding = (
        F.when(is_open & status.isin(*PAID_OFF_STATUSES), "paid_off_with_balance")
        .when(~is_open & status.isin(*_OPEN_STATUSES), "open_without_balance")
        .when(
            (F.col("fecha_vencimiento") < cutoff) & status.isin(*NOT_YET_DUE_STATUSES),
            "already_due",
        )
        .when(
            (F.col("fecha_vencimiento") > cutoff) & status.isin(*IN_ARREARS_STATUSES),
            "not_yet_due",
        )
        .when(
            status.isNull() | ~status.isin(*PAID_OFF_STATUSES, *_OPEN_STATUSES),
            "unknown_status",
        )
    )
    return ledger.select(
        "debt_id",
        "customer_id",
        "estado",
        "fecha_vencimiento",
        from_cents("balance_cents").alias("saldo"),
        finding.alias("finding"),
    ).filter(F.col("finding").isNotNull())


def stale_status_audit(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Report stale statuses that keep paid debts in collection or exclude open debts from it."""
    tables = open_portfolio(spark, source)
    return find_inconsistent_statuses(tables.deuda, tables.pagos, cutoff)
