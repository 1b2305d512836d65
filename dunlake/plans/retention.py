"""Data retention: erase the PII of settled, long-inactive customers while preserving financial records.

Parquet files are immutable, so each table is staged without the expired values and then overwritten from that copy.
At least one of the two is always complete. A run deletes its own staging copies. If it is interrupted, the next run
can restore the table from the leftover copy, which is then subject to PII erasure like any other table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.functions.money import to_cents, total
from dunlake.functions.names import quoted, snake_name
from dunlake.kpis.customer import IDENTITY_COLUMNS
from dunlake.lake import Lake
from dunlake.operators.combine import broadcast_if_small, union_by_name
from dunlake.plans.gold import KPI_CLIENTE
from dunlake.plans.publish import external_table_name, snapshot_table_name
from dunlake.sources import catalog, storage
from dunlake.sources.parquet import (
    is_write_complete,
    overwrite_table,
    read_table,
    rewriting,
)
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.records import from_records
from dunlake.sources.scratch import Workspace
from dunlake.tables import CLIENTES, DEUDA, GESTIONES, PAGOS, PROMESAS

log = logging.getLogger(__name__)

PII_COLUMNS = ("dni", "nombre", "telefono", "direccion")

_MANIFEST_SCHEMA = "path string, outcome string, rows_erased long"


class ErasureResult(NamedTuple):
    """One row of the erasure manifest. `outcome` is `erased`, `clean`, or `left: <reason>`."""

    path: str
    outcome: str
    rows_erased: int = 0


def expired_customers(tables: Portfolio, retention_date: date) -> DataFrame:
    """Return each `customer_id` with no outstanding balance and no row dated on or after `retention_date`."""
    signed_cents = {
        DEUDA.name: to_cents(DEUDA.amount),
        PAGOS.name: -to_cents(PAGOS.amount),
    }
    activity_dfs = [
        tables.silver(table).select(
            "customer_id", table.date, signed_cents.get(table.name, F.lit(0))
        )
        for table in (CLIENTES, DEUDA, PAGOS, PROMESAS, GESTIONES)
    ]
    by_customer = union_by_name(
        *(df.toDF("customer_id", "day", "owed") for df in activity_dfs)
    ).groupBy("customer_id")
    summary_df = by_customer.agg(
        total("owed").alias("owed"),
        F.count_if(F.col("day") >= retention_date).alias("recent"),
    )
    return summary_df.filter("owed <= 0 AND recent = 0").select("customer_id")


def erase_expired_customers(
    spark: SparkSession, lake_root: str, retention_date: date, source: str | None = None
) -> DataFrame:
    """Null out the national id, name, phone and address of settled customers inactive since `retention_date`.

    Rewrites the lake's customer Parquet tables in Bronze, Silver and Gold, and all its dashboard snapshots,
    including superseded ones. All rows and other columns are preserved, and the expired ids are appended to
    `logs/expired_customers`. Expiry is determined from the lake's own tables, or from those at `source`.

    Returns the outcome for each path. Delivered CSV, failed writes and tables with unknown headers are reported as
    `left` and must be removed by their owner. If interrupted, rerun this job before any other writes to the lake.
    """
    lake = Lake(lake_root)
    storage.require_paths(spark, lake.root)
    _recover_interrupted_overwrites(spark, lake)
    with Workspace(spark) as workspace:
        expired_df = workspace.table(
            expired_customers(
                open_portfolio(spark, source or lake.root), retention_date
            )
        )
        _record_expired_customers(expired_df, lake, workspace)
        expired_ids_df = broadcast_if_small(expired_df)
        manifest = map_concurrently(
            spark,
            lambda target: _erase_pii(lake, *target, expired_ids_df),
            _find_pii_tables(spark, lake),
        )

    for database in storage.list_folder(spark, lake.snapshots_root):
        for name in (
            external_table_name(database.name, KPI_CLIENTE),
            snapshot_table_name(database.name, KPI_CLIENTE),
        ):
            if spark.catalog.tableExists(name):
                spark.catalog.refreshTable(name)

    if storage.exists(spark, csv_path := lake.bronze_csv(CLIENTES.name)):
        manifest.append(_skip_erasure(csv_path, "delivered CSV"))
    return from_records(spark, manifest, _MANIFEST_SCHEMA)


def _record_expired_customers(
    expired_df: DataFrame, lake: Lake, workspace: Workspace
) -> None:
    spark = expired_df.sparkSession
    path = lake.expired_customers
    if storage.exists(spark, path):
        expired_df = workspace.table(
            expired_df.join(
                read_table(spark, path, expired_df.schema), "customer_id", "anti"
            )
        )
        if expired_df.isEmpty():
            return
    expired_df.write.parquet(path, mode="append")


def _find_pii_tables(
    spark: SparkSession, lake: Lake
) -> list[tuple[str, Sequence[str]]]:
    """Return the path and required columns of each Parquet table in the lake that contains PII."""
    derived_paths = [lake.gold(KPI_CLIENTE.name), lake.gold("dim_cliente")]
    for database in storage.list_folder(spark, lake.snapshots_root):
        derived_paths += catalog.list_snapshot_folders(
            spark, database.path, KPI_CLIENTE.snapshot
        )
    derived_paths += [
        f"{staging_copy.path}/rows"
        for staging_copy in _find_leftover_copies(spark, lake)
    ]
    targets = [
        (layer_path(CLIENTES.name), CLIENTES.columns)
        for layer_path in (lake.bronze, lake.silver, lake.generic_silver)
    ]
    targets += [(path, IDENTITY_COLUMNS) for path in derived_paths]
    return [(path, columns) for path, columns in targets if storage.exists(spark, path)]


def _erase_pii(
    lake: Lake, path: str, columns: Sequence[str], expired_df: DataFrame
) -> ErasureResult:
    spark = expired_df.sparkSession
    if not is_write_complete(spark, path):
        return _skip_erasure(path, "failed write")
    df = read_table(spark, path)
    columns_by_name = {snake_name(name): df[quoted(name)] for name in df.columns}
    if len(columns_by_name) < len(df.columns) or not columns_by_name.keys() >= set(
        columns
    ):
        return _skip_erasure(path, "unknown headers")

    join_condition = (
        columns_by_name["customer_id"]
        .try_cast("long")
        .eqNullSafe(expired_df["customer_id"])
    )
    has_pii = F.coalesce(
        *(
            columns_by_name[name].cast("string")
            for name in PII_COLUMNS
            if name in columns_by_name
        )
    ).isNotNull()
    affected_count = df.filter(has_pii).join(expired_df, join_condition, "semi").count()
    if not affected_count:
        return ErasureResult(path, "clean")

    def redact_column(name: str) -> Column:
        value = df[quoted(name)]
        return (
            F.when(expired_df["customer_id"].isNull(), value).alias(name)
            if snake_name(name) in PII_COLUMNS
            else value
        )

    redacted_df = df.join(expired_df, join_condition, "left").select(
        *map(redact_column, df.columns)
    )
    with Workspace(spark, lake.erasure_copies, keep_on_error=True) as workspace:
        staging_path = workspace.new_path(
            quote(path.removeprefix(lake.under("")), safe="")
        )
        _rewrite_table(_rewrite_table(redacted_df, f"{staging_path}/rows"), path)
    log.info("Erased the personal data in %d rows of %s", affected_count, path)
    return ErasureResult(path, "erased", affected_count)


def _recover_interrupted_overwrites(spark: SparkSession, lake: Lake) -> None:
    """Complete interrupted overwrites. Each staging copy is checked only once, so it never replaces newer data."""
    for staging_copy in _find_leftover_copies(spark, lake):
        data_path = f"{staging_copy.path}/rows"
        marker_path = f"{staging_copy.path}/_CONSIDERED"
        table_path = lake.under(unquote(staging_copy.name))
        if not storage.exists(spark, marker_path):
            if is_write_complete(spark, data_path) and not is_write_complete(
                spark, table_path
            ):
                _rewrite_table(read_table(spark, data_path), table_path)
            storage.create_marker(spark, marker_path)


def _find_leftover_copies(
    spark: SparkSession, lake: Lake
) -> Iterator[storage.ListingEntry]:
    """Yield the staging copies left by interrupted runs. Each is named after its table's path within the lake."""
    for workspace in storage.list_folder(spark, lake.erasure_copies):
        yield from storage.list_folder(spark, workspace.path)


def _rewrite_table(df: DataFrame, path: str) -> DataFrame:
    with rewriting(df.sparkSession, path):
        return overwrite_table(df, path)


def _skip_erasure(path: str, reason: str) -> ErasureResult:
    log.warning("%s may still hold expired personal data: %s", path, reason)
    return ErasureResult(path, f"left: {reason}")
