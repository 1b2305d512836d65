"""Access to a portfolio's tables, independent of storage format."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.names import quoted, snake_name
from dunlake.lake import Lake
from dunlake.operators.cleaning import clean_to_silver
from dunlake.sources import storage
from dunlake.sources.parquet import require_complete_write, read_table
from dunlake.sources.typed_csv import read_typed_csv
from dunlake.tables import (
    CALENDARIO,
    CLIENTES,
    DEUDA,
    GESTIONES,
    GESTORES,
    PAGOS,
    PRODUCTOS,
    PROMESAS,
    TYPED_TABLES,
    TableSpec,
)


class Portfolio(ABC):
    """Exposes each table as delivered (`raw`) or cleaned (`silver` and the per-table properties)."""

    @abstractmethod
    def raw(self, table: TableSpec) -> DataFrame:
        """Read the table's uncleaned rows using its declared schema."""

    def silver(self, table: TableSpec) -> DataFrame:
        return clean_to_silver(self.raw(table), table)

    @cached_property
    def clientes(self) -> DataFrame:
        return self.silver(CLIENTES)

    @cached_property
    def deuda(self) -> DataFrame:
        return self.silver(DEUDA)

    @cached_property
    def pagos(self) -> DataFrame:
        return self.silver(PAGOS)

    @cached_property
    def gestiones(self) -> DataFrame:
        return self.silver(GESTIONES)

    @cached_property
    def productos(self) -> DataFrame:
        return self.silver(PRODUCTOS)

    @cached_property
    def promesas(self) -> DataFrame:
        return self.silver(PROMESAS)

    @cached_property
    def gestores(self) -> DataFrame:
        return self.silver(GESTORES)

    @cached_property
    def calendario(self) -> DataFrame:
        return self.silver(CALENDARIO)


class ParquetExtracts(Portfolio):
    """Portfolio backed by a folder with one `<table>.parquet` per extract. Rows are cleaned on read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"

    def raw(self, table: TableSpec) -> DataFrame:
        return read_table(self._spark, self.path(table.name), table.schema)


class CsvExtracts(Portfolio):
    """Portfolio backed by the `bronze/<table>.csv` files of a lake or delivery. Rows are cleaned on read.

    The agent and calendar tables are not part of a refresh. If their CSV is missing, they fall back to generic Silver.
    """

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._spark = spark
        self._lake = lake

    def raw(self, table: TableSpec) -> DataFrame:
        csv_path = self._lake.bronze_csv(table.name)
        generic_path = self._lake.generic_silver(table.name)
        if (
            table in TYPED_TABLES
            or storage.exists(self._spark, csv_path)
            or not storage.exists(self._spark, generic_path)
        ):
            return read_typed_csv(self._spark, csv_path, table)
        return _conform_to_schema(
            read_table(self._spark, require_complete_write(self._spark, generic_path)),
            table,
        )


class RefreshedLake(CsvExtracts):
    """Portfolio backed by a refreshed lake. Cleaned rows are read from the materialized Silver tables.

    Reading a table whose last write is incomplete raises `IncompleteWriteError`.
    """

    def silver(self, table: TableSpec) -> DataFrame:
        if table not in TYPED_TABLES:
            return super().silver(table)
        return read_table(
            self._spark,
            require_complete_write(self._spark, self._lake.silver(table.name)),
            table.silver_schema,
        )


def open_portfolio(spark: SparkSession, source: str) -> Portfolio:
    """Open the portfolio at `source`, either a lake root (refreshed or not) or a folder of Parquet extracts."""
    lake = Lake(source)
    if all(storage.exists(spark, lake.silver(table.name)) for table in TYPED_TABLES):
        return RefreshedLake(spark, lake)
    return (
        CsvExtracts(spark, lake)
        if storage.exists(spark, lake.bronze_root)
        else ParquetExtracts(spark, source)
    )


def _conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast to the table's schema, by name if all columns are present, otherwise by position. Invalid values become null."""
    columns_by_snake_name = {snake_name(name): name for name in df.columns}
    source_columns = (
        [columns_by_snake_name[name] for name in table.columns]
        if columns_by_snake_name.keys() >= set(table.columns)
        else df.columns
    )
    exprs = [F.col(quoted(name)) for name in source_columns] + [F.lit(None)] * len(
        table.columns
    )
    return df.select(
        *[
            expr.try_cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, table.schema)
        ]
    )
