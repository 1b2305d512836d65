"""Quarantine records that ingestion would silently drop or coerce, so they can be fixed at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.functions.text import concat_matching_names
from dunlake.lake import Lake
from dunlake.operators.cleaning import has_keys
from dunlake.operators.combine import union_by_name
from dunlake.quality.delivery import malformed_lines
from dunlake.sources.parquet import overwrite_table
from dunlake.sources.portfolio import ParquetExtracts, open_portfolio
from dunlake.tables import ARCHIVED_FILES, ARCHIVED_LINES, TYPED_TABLES, TableSpec


def find_rejected_rows(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows rejected from Silver with all their columns, listing null required keys in `missing_keys`."""
    missing_keys = concat_matching_names(
        {key: F.col(key).isNull() for key in table.required}
    )
    return raw_df.filter(~has_keys(table.required)).withColumn(
        "missing_keys", missing_keys
    )


def quarantine_rejected_rows(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite each table's quarantine with the rows dropped by cleaning, and return a combined summary."""
    tables = open_portfolio(spark, source)
    lake = Lake.at_or_scratch(spark, lake_root)

    def write_quarantine(table: TableSpec) -> DataFrame:
        quarantined_df = overwrite_table(
            find_rejected_rows(tables.raw(table), table), lake.quarantine(table.name)
        )
        return _summarize_rejected_rows(quarantined_df, table)

    return union_by_name(*map_concurrently(spark, write_quarantine, TYPED_TABLES))


def _summarize_rejected_rows(rejected_df: DataFrame, table: TableSpec) -> DataFrame:
    def get_column_or_null(name: str | None, data_type: str) -> Column:
        return F.col(name) if name in table.columns else F.lit(None).cast(data_type)

    return rejected_df.select(
        F.lit(table.name).alias("table_name"),
        "missing_keys",
        F.col(table.id).alias("record_id"),
        get_column_or_null("customer_id", "long").alias("customer_id"),
        get_column_or_null(table.amount, "double").alias("amount"),
        get_column_or_null(table.date, "string").alias("raw_date"),
    )


def quarantine_malformed_csv_lines(
    spark: SparkSession, archive: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine and return the delivered lines that have too few or too many cells, or an unparseable number."""
    tables = ParquetExtracts(spark, archive)
    malformed_df = malformed_lines(
        tables.raw(ARCHIVED_FILES), tables.raw(ARCHIVED_LINES)
    )
    return overwrite_table(
        malformed_df, Lake.at_or_scratch(spark, lake_root).quarantine("malformed_lines")
    )
