"""Write the Gold tables and verify that they can be read back."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dunlake.concurrency import map_concurrently
from dunlake.kpis.category import category_kpis
from dunlake.kpis.customer import customer_kpis
from dunlake.lake import Lake
from dunlake.sources.parquet import TableAudit, overwrite_with_audit, read_table
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.records import from_records


@dataclass(frozen=True)
class GoldTable:
    """A KPI table definition: its transformation, and the key and amount columns to audit."""

    name: str
    compute: Callable[[Portfolio], DataFrame]
    key: str
    amount: str

    @property
    def snapshot(self) -> str:
        """The name of the snapshot table that dashboards read."""
        return f"{self.name}_bi"

    def write(self, tables: Portfolio, lake: Lake) -> TableAudit:
        return overwrite_with_audit(
            self.compute(tables), lake.gold(self.name), [self.key], self.amount
        )


KPI_CLIENTE = GoldTable(
    "kpi_cliente",
    lambda tables: customer_kpis(
        tables.clientes, tables.deuda, tables.pagos, tables.gestiones
    ),
    key="customer_id",
    amount="deuda_pendiente",
)
KPI_DEUDA_CATEGORIA = GoldTable(
    "kpi_deuda_categoria",
    lambda tables: category_kpis(tables.deuda, tables.productos),
    key="categoria",
    amount="total_deuda_categoria",
)
GOLD_TABLES = (KPI_CLIENTE, KPI_DEUDA_CATEGORIA)


def write_gold(spark: SparkSession, tables: Portfolio, lake: Lake) -> list[TableAudit]:
    """Overwrite both Gold tables."""
    return map_concurrently(spark, lambda table: table.write(tables, lake), GOLD_TABLES)


def count_gold_rows(spark: SparkSession, gold_root: str) -> DataFrame:
    """Read both Gold tables from storage and count their rows. Fails if either is missing or unreadable."""

    def count_rows(table: GoldTable) -> tuple[str, int]:
        return (
            table.name,
            read_table(spark, f"{gold_root.rstrip('/')}/{table.name}").count(),
        )

    return from_records(
        spark,
        map_concurrently(spark, count_rows, GOLD_TABLES),
        "table_name string, num_rows long",
    )


def _rebuild_gold_table(
    spark: SparkSession, source: str, table: GoldTable, lake_root: str | None
) -> DataFrame:
    lake = Lake.at_or_scratch(spark, lake_root)
    table.write(open_portfolio(spark, source), lake)
    return read_table(spark, lake.gold(table.name))


def kpi_cliente(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the Gold table of debt, payments, balance, recovery rate and contacts per customer."""
    return _rebuild_gold_table(spark, source, KPI_CLIENTE, lake_root)


def kpi_deuda_categoria(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the Gold table of total debt and debt count per product category."""
    return _rebuild_gold_table(spark, source, KPI_DEUDA_CATEGORIA, lake_root)


def audit_gold_outputs(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild both Gold tables, then read them back and return their row counts."""
    lake = Lake.at_or_scratch(spark, lake_root)
    write_gold(spark, open_portfolio(spark, source), lake)
    return count_gold_rows(spark, lake.gold_root)
