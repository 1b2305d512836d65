"""Schema-agnostic pipeline that deduplicates Bronze Parquet tables into Silver.

It is deliberately separate from the typed refresh, because dropping duplicates changes the totals that Gold reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from dunlake.lake import Lake
from dunlake.operators.cleaning import clean_generic
from dunlake.plans.ingest import ingest_raw_folder
from dunlake.sources import storage
from dunlake.sources.parquet import (
    require_complete_write,
    overwrite_with_audit,
    overwrite_table,
    read_table,
)
from dunlake.sources.portfolio import ParquetExtracts
from dunlake.sources.records import from_records
from dunlake.tables import GENERIC_TABLES, GESTIONES

_MANIFEST_SCHEMA = "table_name string, rows_in long, rows_out long, column_names string"


class DeduplicatedTable(NamedTuple):
    """One manifest row. `column_names` is a comma-separated list of the Silver table's columns."""

    table_name: str
    rows_in: int
    rows_out: int
    column_names: str


def deduplicate_bronze(
    spark: SparkSession,
    lake_root: str,
    tables: Sequence[str] = GENERIC_TABLES,
    extracts: str | None = None,
) -> DataFrame:
    """Deduplicate each Bronze table in order, overwrite its generic Silver table, and return a manifest.

    Reads the lake's Bronze tables or, if `extracts` is set, `<table>.parquet` in that folder. The run
    fails at the first missing or unreadable table, leaving the remaining tables unchanged.
    """
    lake = Lake(lake_root)

    def deduplicate_table(name: str) -> DeduplicatedTable:
        path = (
            ParquetExtracts(spark, extracts).path(name)
            if extracts
            else require_complete_write(spark, lake.bronze(name))
        )
        observation = Observation()
        silver_df = clean_generic(read_table(spark, path), observation)
        audit = overwrite_with_audit(silver_df, lake.generic_silver(name))
        return DeduplicatedTable(
            name,
            observation.get["rows_in"],
            audit.num_rows,
            ",".join(silver_df.columns),
        )

    return from_records(
        spark, [deduplicate_table(name) for name in tables], _MANIFEST_SCHEMA
    )


def ingest_and_deduplicate(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    tables: Sequence[str] = GENERIC_TABLES,
) -> DataFrame:
    """Ingest raw CSV files into Bronze, deduplicate them into generic Silver, and return the Silver manifest.

    If the folder is missing, an error is logged and Silver is not rebuilt from stale Bronze data.
    """
    ingest_raw_folder(spark, raw_folder, lake_root)
    return deduplicate_bronze(
        spark, lake_root, tables if storage.exists(spark, raw_folder) else ()
    )


def generic_bronze_to_silver(
    spark: SparkSession, extracts: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate all eight Parquet extracts in a folder into Silver, and return input and output row counts."""
    return deduplicate_bronze(
        spark, Lake.at_or_scratch(spark, lake_root).root, extracts=extracts
    )


def silver_generic_table(
    spark: SparkSession,
    extracts: str,
    table: str = GESTIONES.name,
    lake_root: str | None = None,
) -> DataFrame:
    """Deduplicate one Parquet extract of any schema into Silver, and return the written table."""
    bronze_df = read_table(spark, ParquetExtracts(spark, extracts).path(table))
    return overwrite_table(
        clean_generic(bronze_df),
        Lake.at_or_scratch(spark, lake_root).generic_silver(table),
    )
