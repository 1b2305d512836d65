"""Incrementally merge deliveries into the customer Gold table instead of rebuilding it.

Alongside Gold, the store holds a rollup per customer (including late-arriving customers) and the increments from
each delivery. Only the keys of these increments are re-read, so that a repeated debt ID, payment ID or
channel is not double-counted. Historical facts are never re-aggregated.

All three tables are bucketed by customer. A merge reads, shuffles and writes only the affected customers.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.kpis.customer import (
    CONTACT_METRICS,
    DEBT_METRICS,
    PAYMENT_METRICS,
    kpis_from_rollups,
)
from dunlake.operators.combine import lookup, union_by_name
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.scratch import Workspace
from dunlake.sources.versioned import KeySelection, StoredTable, VersionedStore
from dunlake.tables import DEUDA, PAGOS, TableSpec

log = logging.getLogger(__name__)

_GOLD = StoredTable("kpi_cliente", keys=("customer_id",), bucketed_by="customer_id")
_ROLLUPS = StoredTable("rollups", keys=("customer_id",), bucketed_by="customer_id")
_INCREMENTS = StoredTable("increments", bucketed_by="customer_id")

# The aggregate function that merges partial values of each metric.
_MERGE_FUNCTIONS = {
    **dict(zip(DEBT_METRICS, (F.sum, F.sum, F.min, F.max))),
    **dict(zip(PAYMENT_METRICS, (F.sum, F.sum, F.min, F.max))),
    **dict(zip(CONTACT_METRICS, (F.sum, F.sum, F.max))),
}

# Maps each distinct-count metric to the column it counts.
_DISTINCT_COUNTS = {
    "num_deudas": "debt_id",
    "num_pagos": "payment_id",
    "num_canales": "canal",
}
_ITEM_KEYS = ("customer_id", *_DISTINCT_COUNTS.values())


class Delivery(NamedTuple):
    """A batch of new Silver rows. `name` is the idempotency key used to detect redelivery."""

    name: str
    clientes: DataFrame
    deuda: DataFrame
    pagos: DataFrame
    gestiones: DataFrame


def merge_delivery(spark: SparkSession, store_root: str, delivery: Delivery) -> bool:
    """Upsert the customers affected by a delivery. Returns False if the delivery was already merged.

    The result does not depend on delivery order. The merge is atomic: an interrupted run has no effect.
    """
    store = VersionedStore(spark, store_root)
    if delivery.name in store:
        log.info("Delivery %s has been merged already", delivery.name)
        return False

    with Workspace(spark) as workspace:
        items, existing = _aggregate_delivery_items(delivery), {}
        if not store.is_empty:
            items = workspace.table(items)
            affected_keys = KeySelection(items.select("customer_id"))
            tables = (_INCREMENTS, _ROLLUPS, _GOLD)
            existing = dict(
                zip(
                    tables,
                    map_concurrently(
                        spark, lambda table: store.read(table, affected_keys), tables
                    ),
                )
            )

        def union_existing(df: DataFrame, table: StoredTable) -> DataFrame:
            return union_by_name(df, existing[table]) if existing else df

        increments = store.upsert(
            _INCREMENTS, _compute_increments(items, existing.get(_INCREMENTS))
        )
        merged = (
            union_existing(increments, _ROLLUPS)
            .groupBy("customer_id")
            .agg(*map(_merge_metric, _MERGE_FUNCTIONS))
        )
        rollups = store.upsert(_ROLLUPS, merged)
        store.upsert(
            _GOLD, kpis_from_rollups(union_existing(delivery.clientes, _GOLD), rollups)
        )
    store.commit(delivery.name)
    return True


def merge_extracts(
    spark: SparkSession, source: str, store_root: str, delivery_name: str
) -> DataFrame:
    """Merge the extracts at `source` into the stored customer Gold table, and return that table."""
    tables = open_portfolio(spark, source)
    delivery = Delivery(
        delivery_name, tables.clientes, tables.deuda, tables.pagos, tables.gestiones
    )
    merge_delivery(spark, store_root, delivery)
    return read_merged_kpis(spark, store_root)


def read_merged_kpis(spark: SparkSession, store_root: str) -> DataFrame:
    """Read the customer Gold table, covering all deliveries merged so far."""
    return VersionedStore(spark, store_root).read(_GOLD)


def _aggregate_delivery_items(delivery: Delivery) -> DataFrame:
    """Aggregate a delivery by customer and debt ID, payment ID or channel. Customer rows add null-metric items."""
    contact_metrics = F.lit(1).alias("num_gestiones"), F.col("fecha_gestion").alias(
        "ultima_gestion"
    )
    facts = union_by_name(
        _select_amount_rows(delivery.deuda, DEUDA, DEBT_METRICS),
        _select_amount_rows(delivery.pagos, PAGOS, PAYMENT_METRICS),
        delivery.gestiones.select("customer_id", "canal", *contact_metrics),
        delivery.clientes.select("customer_id"),
    )
    return facts.groupBy(*_ITEM_KEYS).agg(
        *[
            _merge_metric(name)
            for name in _MERGE_FUNCTIONS
            if name not in _DISTINCT_COUNTS
        ]
    )


def _compute_increments(
    items: DataFrame, existing_increments: DataFrame | None
) -> DataFrame:
    """Add distinct-count increments to `items`, counting an ID or channel only if it is new for the customer."""
    is_new = F.lit(True)
    if existing_increments is not None:
        seen_keys = existing_increments.filter("is_new").select(
            *_ITEM_KEYS, F.lit(True).alias("seen")
        )
        items, is_new = lookup(items, seen_keys, _ITEM_KEYS), F.col("seen").isNull()
    counts = {
        name: F.when(F.col(column).isNotNull(), is_new.cast("int"))
        for name, column in _DISTINCT_COUNTS.items()
    }
    return items.withColumns({"is_new": is_new, **counts}).drop("seen")


def _select_amount_rows(
    df: DataFrame, table: TableSpec, metrics: tuple[str, ...]
) -> DataFrame:
    amount_metric, _, min_date_metric, max_date_metric = metrics
    source_columns = {
        amount_metric: table.amount,
        min_date_metric: table.date,
        max_date_metric: table.date,
    }
    return df.select(
        "customer_id",
        table.id,
        *[F.col(source).alias(name) for name, source in source_columns.items()],
    )


def _merge_metric(figure: str) -> Column:
    return _MERGE_FUNCTIONS[figure](figure).alias(figure)
