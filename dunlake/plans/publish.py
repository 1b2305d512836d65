"""Publish Gold tables to dashboards, either standalone or as the final step of a full refresh.

`ext_<kpi>` is an external table over the Gold folder and always reflects its current data. `<kpi>_bi` is a
snapshot with its own copy of the data, so dashboards keep working while Gold is being rebuilt.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from dunlake.lake import Lake
from dunlake.plans.gold import GOLD_TABLES, GoldTable
from dunlake.plans.refresh import ProgressCallback, refresh_lake
from dunlake.sources import catalog

log = logging.getLogger(__name__)

Result = TypeVar("Result")

DEFAULT_DATABASE = "collections"
RETRY_DELAY = timedelta(minutes=3)


def external_table_name(database: str, table: GoldTable) -> str:
    return catalog.qualified_name(database, f"ext_{table.name}")


def snapshot_table_name(database: str, table: GoldTable) -> str:
    return catalog.qualified_name(database, table.snapshot)


def register_gold(
    spark: SparkSession, lake_root: str, database: str = DEFAULT_DATABASE
) -> None:
    """Register both Gold folders as external tables if they are not already registered.

    For a non-persistent catalog, this also restores the most recently published dashboard tables.
    """
    lake = Lake(lake_root)
    catalog.ensure_database(spark, database, lake.snapshots(database))
    for table in GOLD_TABLES:
        catalog.restore_snapshot(spark, database, table.snapshot)
    for table in GOLD_TABLES:
        catalog.register_external_table(
            spark, external_table_name(database, table), lake.gold(table.name)
        )


def snapshot_gold(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Replace the two dashboard tables sequentially, stopping at the first error.

    A table whose snapshot fails keeps its previous data.
    """
    for table in GOLD_TABLES:
        catalog.publish_snapshot(
            catalog.read_external_table(spark, external_table_name(database, table)),
            database,
            table.snapshot,
        )


def refresh_and_publish(
    spark: SparkSession,
    lake_root: str,
    database: str = DEFAULT_DATABASE,
    retry_delay: timedelta = RETRY_DELAY,
    on_written: ProgressCallback | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Refresh the lake, register Gold, replace the dashboard tables and return the refresh manifest.

    A failed step is retried once after `retry_delay`. A second failure aborts the run and skips the remaining
    steps, so dashboards never see the output of an incomplete refresh. A retried refresh reuses the Silver
    tables completed by the first attempt, unless their extracts or output files have changed.
    """
    root = Lake(lake_root).root
    refresh = partial(
        refresh_lake, spark, root, csv_folder, on_written, silver_writes={}
    )
    manifest = _retry_once("refresh", refresh, retry_delay)
    _retry_once(
        "registration", lambda: register_gold(spark, root, database), retry_delay
    )
    _retry_once("snapshot", lambda: snapshot_gold(spark, database), retry_delay)
    return manifest


def _retry_once(step_name: str, step: Callable[[], Result], delay: timedelta) -> Result:
    try:
        return step()
    except Exception as error:
        log.warning(
            "The %s failed and is tried again in %s: %s", step_name, delay, error
        )
    sleep(delay.total_seconds())
    return step()
