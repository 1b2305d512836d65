"""Jobs that rebuild a single typed Silver table.

Each `silver_*` job cleans one table from `source`, overwrites it in the lake at `lake_root` (a scratch
lake by default) and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunlake.lake import Lake
from dunlake.operators.cleaning import clean_to_silver
from dunlake.sources.parquet import TableAudit, overwrite_with_audit
from dunlake.sources.portfolio import RefreshedLake, open_portfolio
from dunlake.tables import (
    CLIENTES,
    DEUDA,
    GESTIONES,
    PAGOS,
    PRODUCTOS,
    PROMESAS,
    TableSpec,
)


def write_silver(raw: DataFrame, table: TableSpec, lake: Lake) -> TableAudit:
    """Clean an extract and overwrite its Silver table, in one pass without a shuffle."""
    return overwrite_with_audit(
        clean_to_silver(raw, table),
        lake.silver(table.name),
        table.required,
        table.amount,
    )


def _rebuild_silver_table(
    spark: SparkSession, source: str, table: TableSpec, lake_root: str | None
) -> DataFrame:
    lake = Lake.at_or_scratch(spark, lake_root)
    write_silver(open_portfolio(spark, source).raw(table), table, lake)
    return RefreshedLake(spark, lake).silver(table)


def silver_clientes(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild customers: drop rows with a null id and parse the registration date. PII is left unchanged."""
    return _rebuild_silver_table(spark, source, CLIENTES, lake_root)


def silver_deuda(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild debts: drop rows with a null id or customer id, parse the due date and normalize the status."""
    return _rebuild_silver_table(spark, source, DEUDA, lake_root)


def silver_pagos(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild payments: drop rows with a null id or customer id and parse the date. `debt_id` is nullable."""
    return _rebuild_silver_table(spark, source, PAGOS, lake_root)


def silver_gestiones(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild contacts: drop rows with a null id or customer id, parse the date and normalize outcome and channel."""
    return _rebuild_silver_table(spark, source, GESTIONES, lake_root)


def silver_productos(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild products: drop rows with a null id, trim the name and normalize the category."""
    return _rebuild_silver_table(spark, source, PRODUCTOS, lake_root)


def silver_promesas(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild promises: drop rows with a null id or customer id and parse the date. `debt_id` is nullable."""
    return _rebuild_silver_table(spark, source, PROMESAS, lake_root)
