"""Catalog tables that expose the lake to dashboards."""

from __future__ import annotations

import json
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from dunlake.functions.names import quoted
from dunlake.sources import storage
from dunlake.sources.parquet import (
    require_complete_write,
    is_write_complete,
    overwrite_table,
    rewriting,
)

log = logging.getLogger(__name__)

_SNAPSHOTS_SUFFIX = ".snapshots"


def qualified_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist, storing its managed tables under `location`."""
    if not spark.catalog.databaseExists(quoted(database)):
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :location"
        )
        spark.sql(statement, {"location": storage.absolute_uri(spark, location)})


def register_external_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a Parquet folder as an external table, without copying data.

    An existing table keeps its definition. Only its cached file listing is refreshed, since it would
    otherwise still reference files from before the last overwrite.
    """
    # The catalog would resolve a relative path against the database location.
    location = storage.absolute_uri(spark, require_complete_write(spark, location))
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
        log.info("Registered %s over %s", name, location)
        return

    spark.catalog.refreshTable(name)
    registered_location = _get_table_location(spark, name)
    if (
        not registered_location
        or storage.absolute_uri(spark, registered_location) != location
    ):
        log.warning(
            "%s stays registered over %s, and does not show %s",
            name,
            registered_location,
            location,
        )


def read_external_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read an external table. Fails if the last write to its location is incomplete."""
    spark.catalog.refreshTable(name)
    if location := _get_table_location(spark, name):
        require_complete_write(spark, location)
    return spark.table(name)


def publish_snapshot(df: DataFrame, database: str, table: str) -> None:
    """Create or replace a table with a snapshot of `df`.

    The snapshot is written to a new versioned folder, and the table is repointed only once the write completes.
    Until then, or if the write fails, readers see the previous data. Older snapshots are retained for in-flight readers.
    """
    spark = df.sparkSession
    name = qualified_name(database, table)
    root = _snapshot_root(spark, database, table)
    folder = f"{root}/{max(_list_snapshot_versions(spark, root), default=0) + 1:08}"
    with rewriting(spark, folder):
        snapshot_df = overwrite_table(df, folder)

    if (
        spark.catalog.tableExists(name)
        and spark.table(name).dtypes == snapshot_df.dtypes
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :location", {"location": folder})
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, path=folder, source="parquet", schema=snapshot_df.schema
        )
    log.info("%s now shows the snapshot %s", name, folder)


def restore_snapshot(spark: SparkSession, database: str, table: str) -> None:
    """Re-register the latest complete snapshot if the table is missing from the catalog."""
    name = qualified_name(database, table)
    root = _snapshot_root(spark, database, table)
    if not spark.catalog.tableExists(name):
        folders = (
            f"{root}/{version:08}"
            for version in sorted(_list_snapshot_versions(spark, root), reverse=True)
        )
        if latest := next(
            (folder for folder in folders if is_write_complete(spark, folder)), None
        ):
            register_external_table(spark, name, latest)


def list_snapshot_folders(
    spark: SparkSession, database_folder: str, table: str
) -> list[str]:
    """List all snapshot folders of a table, including incomplete and unregistered ones."""
    root = f"{database_folder}/{table}{_SNAPSHOTS_SUFFIX}"
    return [f"{root}/{version:08}" for version in _list_snapshot_versions(spark, root)]


def _snapshot_root(spark: SparkSession, database: str, table: str) -> str:
    folder = unquote(spark.catalog.getDatabase(quoted(database)).locationUri)
    return f"{folder.rstrip('/')}/{table}{_SNAPSHOTS_SUFFIX}"


def _list_snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    return [
        int(entry.name)
        for entry in storage.list_folder(spark, root)
        if entry.name.isdecimal()
    ]


def _get_table_location(spark: SparkSession, name: str) -> str | None:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]).get(
        "location"
    )
