"""Main pipeline job: build six Silver and two Gold tables from six Bronze CSV extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dunlake.concurrency import map_concurrently
from dunlake.lake import Lake
from dunlake.plans.gold import GOLD_TABLES, GoldTable
from dunlake.plans.silver import write_silver
from dunlake.sources import storage
from dunlake.sources.parquet import TableAudit
from dunlake.sources.portfolio import RefreshedLake
from dunlake.sources.records import from_records
from dunlake.tables import TYPED_TABLES, TableSpec

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = "layer string, table_name string, num_rows long, num_columns int, null_key_rows long, amount_total double"


class WrittenTable(NamedTuple):
    """One row of the refresh manifest."""

    layer: str
    table_name: str
    num_rows: int
    num_columns: int
    null_key_rows: int
    amount_total: float | None


class SilverWrite(NamedTuple):
    """A completed Silver write: fingerprints of its input and output files, and its audit metrics."""

    files: set[storage.FileFingerprint]
    audit: TableAudit


ProgressCallback = Callable[[WrittenTable], None]


def refresh_lake(
    spark: SparkSession,
    lake_root: str,
    csv_folder: str | None = None,
    on_written: ProgressCallback | None = None,
    *,
    silver_writes: dict[str, SilverWrite] | None = None,
) -> DataFrame:
    """Rebuild Silver and Gold from the six CSV extracts, and return an audit row for each table written.

    Extracts are read from `<table>.csv` in the lake's `bronze/`, or in `csv_folder`. Each is parsed once: Gold
    is computed from the stored Silver tables, and audit metrics are observed during the eight writes. Every
    write is an overwrite, so an interrupted run can safely be rerun. `on_written` is called for each
    completed table, from the thread that wrote it.

    Attempts of the same run may share `silver_writes`, which tracks completed Silver tables. A retry reuses
    and still reports those tables, unless their extracts or output files have changed since.

    Raises:
        ValueError: If no lake root is given.
        FileNotFoundError: If an extract is missing. Raised before anything is written.
    """
    lake = Lake(lake_root, csv_folder)
    storage.require_paths(
        spark, *[lake.bronze_csv(table.name) for table in TYPED_TABLES]
    )
    tables = RefreshedLake(spark, lake)
    silver_writes = {} if silver_writes is None else silver_writes

    def report_write(layer: str, table_name: str, audit: TableAudit) -> WrittenTable:
        entry = WrittenTable(
            layer,
            table_name,
            audit.num_rows,
            audit.num_columns,
            audit.null_key_rows,
            audit.amount_total,
        )
        if on_written:
            on_written(entry)
        return entry

    def refresh_silver_table(table: TableSpec) -> WrittenTable:
        # Fingerprint before reading, so an extract replaced during the write is detected as changed.
        source_fingerprints = storage.get_file_fingerprints(
            spark, lake.bronze_csv(table.name)
        )
        target_path = lake.silver(table.name)
        previous_write = silver_writes.get(table.name)
        if (
            previous_write
            and previous_write.files
            == source_fingerprints | storage.get_file_fingerprints(spark, target_path)
        ):
            log.info("Kept %s, which an earlier attempt finished", target_path)
            return report_write("silver", table.name, previous_write.audit)
        audit = write_silver(tables.raw(table), table, lake)
        silver_writes[table.name] = SilverWrite(
            source_fingerprints | storage.get_file_fingerprints(spark, target_path),
            audit,
        )
        return report_write("silver", table.name, audit)

    def refresh_gold_table(table: GoldTable) -> WrittenTable:
        return report_write("gold", table.name, table.write(tables, lake))

    manifest = map_concurrently(spark, refresh_silver_table, TYPED_TABLES)
    manifest += map_concurrently(spark, refresh_gold_table, GOLD_TABLES)
    return from_records(spark, manifest, _MANIFEST_SCHEMA)
