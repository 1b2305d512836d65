"""Path-based entry points for the streaming jobs. Each reads `<landing>/<table>` and maintains a table at `target`.

Without an `interval`, a job processes the available files and stops. On restart, it resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dunlake.sources import storage
from dunlake.sources.parquet import read_table
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.versioned import VersionedStore
from dunlake.streaming.kpis import (
    CATEGORY_DEBT,
    CONTACT_ACTIVITY,
    CUSTOMER_BALANCES,
    start_category_debt,
    start_contact_activity,
    start_customer_balances,
)
from dunlake.streaming.landing import FileFormat, LandingZone
from dunlake.streaming.matches import start_promise_matches
from dunlake.streaming.silver import DISTINCT_ROWS, start_cleaning, start_deduplication
from dunlake.streaming.sinks import StreamOptions
from dunlake.tables import get_typed_table

TriggerInterval = timedelta | None


def stream_to_silver(
    spark: SparkSession,
    table: str,
    landing: str,
    target: str,
    files: FileFormat = "csv",
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Clean a table's incoming files and append them to Silver, processing each file exactly once."""
    spec = get_typed_table(table)
    return start_cleaning(
        LandingZone(spark, landing, files).raw(spec),
        spec,
        target,
        StreamOptions(interval),
    )


def stream_distinct_rows(
    spark: SparkSession,
    table: str,
    landing: str,
    target: str,
    files: FileFormat = "csv",
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Deduplicate and store a table's raw rows, regardless of how late duplicates arrive."""
    return start_deduplication(
        LandingZone(spark, landing, files).raw(get_typed_table(table)),
        target,
        StreamOptions(interval),
    )


def stream_customer_balances(
    spark: SparkSession,
    landing: str,
    target: str,
    files: FileFormat = "csv",
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Update each customer's balance and recovery rate as debts and payments arrive."""
    landing_zone = LandingZone(spark, landing, files)
    return start_customer_balances(
        landing_zone.deuda, landing_zone.pagos, target, StreamOptions(interval)
    )


def stream_category_debt(
    spark: SparkSession,
    landing: str,
    source: str,
    target: str,
    files: FileFormat = "csv",
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Update the category KPI as debts arrive, using the product catalogue at `source`."""
    productos = open_portfolio(spark, source).productos
    return start_category_debt(
        LandingZone(spark, landing, files).deuda,
        productos,
        target,
        StreamOptions(interval),
    )


def stream_contact_activity(
    spark: SparkSession,
    landing: str,
    target: str,
    files: FileFormat = "csv",
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Update contact volumes per day and channel, restating earlier days for late-arriving contacts."""
    return start_contact_activity(
        LandingZone(spark, landing, files).gestiones, target, StreamOptions(interval)
    )


def stream_promise_matches(
    spark: SparkSession,
    landing: str,
    target: str,
    files: FileFormat = "csv",
    interval: TriggerInterval = None,
) -> StreamingQuery:
    """Record each payment that matches a promise to pay on the same debt, regardless of arrival order."""
    landing_zone = LandingZone(spark, landing, files)
    return start_promise_matches(
        landing_zone.promesas, landing_zone.pagos, target, StreamOptions(interval)
    )


def streamed_table(spark: SparkSession, target: str) -> DataFrame:
    """Read a streaming job's output table at `target`, as of its last committed batch."""
    for table in (DISTINCT_ROWS, CUSTOMER_BALANCES, CATEGORY_DEBT, CONTACT_ACTIVITY):
        if storage.exists(spark, f"{target}/{table.name}"):
            return VersionedStore(spark, target).read(table)
    return read_table(spark, target)
