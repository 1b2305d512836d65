"""KPIs maintained incrementally from streams of Silver rows.

Each `start_*` job upserts the rows changed by a micro-batch into a versioned table at its `target`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.money import from_cents, or_zero, safe_divide, total
from dunlake.kpis.category import with_categories
from dunlake.operators.combine import lookup
from dunlake.reports.customers.totals import union_debts_and_payments
from dunlake.sources.versioned import StoredTable, VersionedStore
from dunlake.streaming.hot_keys import IS_NEW_COLUMN, join_static, track_keys
from dunlake.streaming.sinks import AVAILABLE_NOW, StreamOptions, update_store

CUSTOMER_BALANCES = StoredTable("customer_balances", keys=("customer_id",))
CATEGORY_DEBT = StoredTable("category_debt", keys=("categoria",))
CONTACT_ACTIVITY = StoredTable("contact_activity", keys=("fecha_gestion", "canal"))


def start_customer_balances(
    deuda: DataFrame,
    pagos: DataFrame,
    target: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each customer's balance, exact to the cent, and recovery rate from the debt and payment streams."""
    owed_cents = total("owed_cents")
    paid_cents = total("paid_cents")
    balances_df = (
        union_debts_and_payments(deuda, pagos)
        .groupBy("customer_id")
        .agg(
            from_cents(owed_cents).alias("total_deuda"),
            from_cents(paid_cents).alias("total_pagado"),
            from_cents(owed_cents - paid_cents).alias("deuda_pendiente"),
            safe_divide(paid_cents, owed_cents).alias("tasa_recuperacion"),
            F.max("fecha_pago").alias("max_fecha_pago"),
        )
    )
    return update_store(
        balances_df,
        target,
        lambda store, batch_df: store.upsert(CUSTOMER_BALANCES, batch_df),
        options,
    )


def start_category_debt(
    deuda: DataFrame,
    productos: DataFrame,
    target: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the category KPI by joining the debt stream to a static product catalogue."""
    return _start_sum_and_distinct(
        with_categories(deuda, productos, join_static),
        CATEGORY_DEBT,
        summed=("total_deuda_categoria", F.col("monto_deuda") * F.col("listings")),
        distinct=("num_deudas_categoria", F.col("debt_id")),
        target=target,
        options=options,
    )


def start_contact_activity(
    gestiones: DataFrame, target: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain contact and distinct customer counts per day and channel. Late contacts count towards their event date."""
    return _start_sum_and_distinct(
        gestiones,
        CONTACT_ACTIVITY,
        summed=("num_gestiones", F.lit(1)),
        distinct=("num_clientes", F.col("customer_id")),
        target=target,
        options=options,
    )


def _start_sum_and_distinct(
    df: DataFrame,
    table: StoredTable,
    *,
    summed: tuple[str, Column],
    distinct: tuple[str, Column],
    target: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain a sum and an exact count of distinct non-null values per key.

    `summed` and `distinct` are (output column name, input expression) pairs.

    Streaming does not support distinct aggregates, and a set per key would grow unbounded in a single state row.
    Instead, each distinct value gets its own small state row, plus one row for the key's sum. Each micro-batch
    increments the stored count by the number of newly seen values.
    """
    (sum_name, sum_input), (count_name, distinct_input) = summed, distinct
    exploded_df = df.withColumn(
        "_value", F.explode(F.array(distinct_input, F.lit(None)))
    )
    aggregated_df = track_keys(
        exploded_df,
        [*table.keys, "_value"],
        F.sum(F.when(F.col("_value").isNull(), sum_input)).alias(sum_name),
    )

    def upsert_batch(store: VersionedStore, batch_df: DataFrame) -> None:
        new_value_count = F.count_if(F.col(IS_NEW_COLUMN) & F.col("_value").isNotNull())
        updates_df = batch_df.groupBy(*table.keys).agg(
            F.max(sum_name).alias(sum_name), new_value_count.alias(count_name)
        )
        if not store.is_empty:
            previous_df = store.read(table).select(
                *table.keys, F.col(count_name).alias("_before")
            )
            updates_df = lookup(updates_df, previous_df, table.keys).withColumn(
                count_name, F.col(count_name) + or_zero("_before")
            )
        store.upsert(table, updates_df.drop("_before"))

    return update_store(aggregated_df, target, upsert_batch, options)
