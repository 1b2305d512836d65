"""Write-audit-publish for Gold tables, auditing new totals against the current dashboard tables.

An empty or duplicated extract still produces well-formed Gold tables, so it can only be detected from the totals.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.functions.money import from_cents, or_zero, to_cents, total
from dunlake.lake import Lake
from dunlake.plans.gold import GOLD_TABLES, KPI_CLIENTE, GoldTable
from dunlake.plans.publish import (
    DEFAULT_DATABASE,
    external_table_name,
    register_gold,
    snapshot_gold,
    snapshot_table_name,
)
from dunlake.sources import storage
from dunlake.sources.parquet import overwrite_with_audit, read_table
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.records import from_records
from dunlake.tables import TableSpec

log = logging.getLogger(__name__)

MAX_RELATIVE_CHANGE = 0.2

_AUDITED_COLUMNS = ("total_deuda", "total_pagado")
_AMOUNT_COLUMNS = (*_AUDITED_COLUMNS, "deuda_pendiente", "total_deuda_categoria")
_LOG_SCHEMA = "attempt int, total_deuda double, total_pagado double, outcome string, reason string, ended_at timestamp"


class _CentsPortfolio(Portfolio):
    """A portfolio with Silver amounts in integer cents, so that totals do not depend on summation order."""

    def __init__(self, tables: Portfolio) -> None:
        self._tables = tables

    def raw(self, table: TableSpec) -> DataFrame:
        return self._tables.raw(table)

    def silver(self, table: TableSpec) -> DataFrame:
        df = self._tables.silver(table)
        return (
            df.withColumn(table.amount, to_cents(table.amount)) if table.amount else df
        )


def attempt_publication(
    spark: SparkSession,
    tables: Portfolio,
    lake: Lake,
    database: str,
    max_change: float = MAX_RELATIVE_CHANGE,
    publish: Callable[[SparkSession, str], None] = snapshot_gold,
) -> None:
    """Rebuild Gold from amounts in integer cents, audit it, and call `publish` if the audit passes.

    The attempt is recorded in the publication log as `published`, `rejected` or `failed`. Errors are then re-raised.
    """

    def write_gold_table(table: GoldTable) -> None:
        df = table.compute(_CentsPortfolio(tables))
        amounts = {
            name: from_cents(or_zero(name))
            for name in _AMOUNT_COLUMNS
            if name in df.columns
        }
        overwrite_with_audit(
            df.withColumns(amounts), lake.gold(table.name), [table.key], table.amount
        )

    new_totals: dict[str, int] = {}
    try:
        map_concurrently(spark, write_gold_table, GOLD_TABLES)
        register_gold(spark, lake.root, database)
        new_totals = _read_totals_in_cents(
            spark, external_table_name(database, KPI_CLIENTE)
        )
        violations = _get_rejection_reason(
            new_totals,
            _read_totals_in_cents(spark, snapshot_table_name(database, KPI_CLIENTE)),
            max_change,
        )
        if not violations:
            publish(spark, database)
    except Exception as error:
        _log_attempt(
            spark,
            lake,
            new_totals,
            "failed",
            f"{type(error).__name__}: {error}".partition("\n\tat ")[0],
        )
        raise
    _log_attempt(
        spark,
        lake,
        new_totals,
        "rejected" if violations else "published",
        violations or "within the limit",
    )


def audit_and_publish(
    spark: SparkSession,
    source: str,
    lake_root: str,
    database: str = DEFAULT_DATABASE,
    max_change: float = MAX_RELATIVE_CHANGE,
) -> DataFrame:
    """Rebuild Gold and replace the dashboard tables, unless debt or payment totals change by more than `max_change`.

    Returns the log of all attempts. A rejected or failed attempt leaves the dashboards readable.
    """
    attempt_publication(
        spark, open_portfolio(spark, source), Lake(lake_root), database, max_change
    )
    return publication_log(spark, lake_root)


def publication_log(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return every publication attempt for a lake, with its totals, outcome and reason."""
    path = Lake(lake_root).publication_log
    empty_df = from_records(spark, [], _LOG_SCHEMA)
    return (
        read_table(spark, path, empty_df.schema)
        if storage.exists(spark, path)
        else empty_df
    )


def _read_totals_in_cents(spark: SparkSession, table_name: str) -> dict[str, int]:
    if not spark.catalog.tableExists(table_name):
        return {}
    sums = [
        total(F.rint(F.col(column) * 100).cast("long")).alias(column)
        for column in _AUDITED_COLUMNS
    ]
    return spark.table(table_name).agg(*sums).first().asDict()


def _get_rejection_reason(
    new_totals: dict[str, int], published_totals: dict[str, int], max_change: float
) -> str:
    """Return why the new totals fail the audit, or "". Zero baselines are skipped, as relative change is undefined."""
    return "; ".join(
        f"{name} would go from {cents / 100:.2f} to {new_totals[name] / 100:.2f}"
        for name, cents in published_totals.items()
        if cents
        and abs(new_totals[name] - cents) > Fraction(str(max_change)) * abs(cents)
    )


def _log_attempt(
    spark: SparkSession,
    lake: Lake,
    new_totals: dict[str, int],
    outcome: str,
    reason: str,
) -> None:
    attempt = publication_log(spark, lake.root).count() + 1
    log.log(
        logging.INFO if outcome == "published" else logging.ERROR,
        "Attempt %d %s: %s",
        attempt,
        outcome,
        reason,
    )
    totals = [
        new_totals[name] / 100 if new_totals else None for name in _AUDITED_COLUMNS
    ]
    entry = attempt, *totals, outcome, reason, datetime.now(timezone.utc)
    from_records(spark, [entry], _LOG_SCHEMA).write.parquet(
        lake.publication_log, mode="append"
    )
