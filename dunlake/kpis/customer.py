"""Debt, payment and collection contact KPIs by customer.

Facts are attributed by `customer_id` only, regardless of status or date. Duplicate rows are included in sums
and in the contact count, but do not affect distinct ID counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import or_zero, outstanding_balance, safe_divide
from dunlake.operators.cleaning import clean_to_silver, clean_generic
from dunlake.operators.combine import lookup, full_outer_join, union_by_name
from dunlake.operators.spreading import split_by_key
from dunlake.sources.portfolio import ParquetExtracts, open_portfolio
from dunlake.tables import CLIENTES, DEUDA, GESTIONES, PAGOS, TableSpec

# Identifying columns allowed in Gold. Phone and address are restricted to Silver.
IDENTITY_COLUMNS = ("customer_id", "dni", "nombre")

DEBT_METRICS = (
    "total_deuda",
    "num_deudas",
    "min_fecha_vencimiento",
    "max_fecha_vencimiento",
)
PAYMENT_METRICS = ("total_pagado", "num_pagos", "min_fecha_pago", "max_fecha_pago")
CONTACT_METRICS = ("num_gestiones", "num_canales", "ultima_gestion")

# Filled with 0 for customers with no fact rows. Debt and payment counts remain null.
_ZERO_FILL_COLUMNS = ("total_deuda", "total_pagado", "num_gestiones", "num_canales")

# Silver contacts, as a single DataFrame or a list of DataFrames with disjoint customers.
Contacts = DataFrame | list[DataFrame]


def _roll_up_amounts(
    df: DataFrame, table: TableSpec, metric_names: tuple[str, ...]
) -> DataFrame:
    agg_exprs = (
        F.sum(table.amount),
        F.count_distinct(table.id),
        F.min(table.date),
        F.max(table.date),
    )
    return df.groupBy("customer_id").agg(*agg_exprs).toDF("customer_id", *metric_names)


def roll_up_debts(deuda: DataFrame) -> DataFrame:
    """Aggregate debts by customer: total owed, distinct debt count, and earliest and latest due dates."""
    return _roll_up_amounts(deuda, DEUDA, DEBT_METRICS)


def roll_up_payments(pagos: DataFrame) -> DataFrame:
    """Aggregate payments by customer: total paid, distinct payment count, and earliest and latest payment dates."""
    return _roll_up_amounts(pagos, PAGOS, PAYMENT_METRICS)


def roll_up_contacts(gestiones: DataFrame) -> DataFrame:
    """Aggregate contacts by customer: row count, distinct channel count and latest contact date."""
    agg_exprs = F.count("*"), F.count_distinct("canal"), F.max(GESTIONES.date)
    return (
        gestiones.groupBy("customer_id")
        .agg(*agg_exprs)
        .toDF("customer_id", *CONTACT_METRICS)
    )


def roll_up_facts(deuda: DataFrame, pagos: DataFrame, gestiones: Contacts) -> DataFrame:
    """Full outer join the three rollups by customer. Metrics are null where a table has no rows for the customer."""
    if isinstance(gestiones, DataFrame):
        contact_rollup = roll_up_contacts(gestiones)
    else:
        # Co-partition with the other two rollups so they need no extra shuffle for the join.
        contact_rollup = union_by_name(*map(roll_up_contacts, gestiones)).repartition(
            "customer_id"
        )
    return full_outer_join(
        "customer_id", roll_up_debts(deuda), roll_up_payments(pagos), contact_rollup
    )


def kpis_from_rollups(clientes: DataFrame, rollups: DataFrame) -> DataFrame:
    """Build one Gold row per customer row, excluding rollups for unknown customers."""

    def build_metric_columns(names: tuple[str, ...]) -> list:
        return [
            or_zero(name).alias(name) if name in _ZERO_FILL_COLUMNS else name
            for name in names
        ]

    return lookup(clientes.select(*IDENTITY_COLUMNS), rollups, "customer_id").select(
        *IDENTITY_COLUMNS,
        *build_metric_columns(DEBT_METRICS + PAYMENT_METRICS),
        outstanding_balance("total_deuda", "total_pagado").alias("deuda_pendiente"),
        safe_divide(or_zero("total_pagado"), "total_deuda").alias("tasa_recuperacion"),
        *build_metric_columns(CONTACT_METRICS),
    )


def customer_kpis(
    clientes: DataFrame, deuda: DataFrame, pagos: DataFrame, gestiones: Contacts
) -> DataFrame:
    """Build the customer Gold table from Silver. The balance can be negative and the recovery rate can exceed 1."""
    return kpis_from_rollups(clientes, roll_up_facts(deuda, pagos, gestiones))


def customer_fact_rollups(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate debts, payments and contacts by customer ID, including unknown IDs excluded from Gold."""
    tables = open_portfolio(spark, source)
    known_customers = (
        tables.clientes.select("customer_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return (
        roll_up_facts(tables.deuda, tables.pagos, tables.gestiones)
        .join(known_customers, "customer_id", "left")
        .select(
            "customer_id",
            F.col("known").isNotNull().alias("known_customer"),
            *DEBT_METRICS,
            *PAYMENT_METRICS,
            *CONTACT_METRICS,
        )
    )


def kpi_cliente_deduplicated(spark: SparkSession, source: str) -> DataFrame:
    """Compute customer KPIs after deduplicating the source rows.

    Deduplication runs before cleaning, so rows that differ only in date format are both kept.

    A single shuffle by customer covers both deduplicating and aggregating contacts. Isolating skewed customer keys
    for that shuffle requires two extra scans of the contacts, so it is done for Parquet but not for CSV.
    """
    tables = open_portfolio(spark, source)
    silver_dfs = [
        clean_to_silver(clean_generic(tables.raw(table)), table)
        for table in (CLIENTES, DEUDA, PAGOS)
    ]
    raw_contacts = tables.raw(GESTIONES)
    if not isinstance(tables, ParquetExtracts):
        return customer_kpis(
            *silver_dfs, clean_to_silver(clean_generic(raw_contacts), GESTIONES)
        )

    # A task may buffer a row three times: in the deduplication sort and in the two hash tables that count channels.
    non_skewed, *skewed = split_by_key(raw_contacts, "customer_id", times_held=3)
    contact_dfs = clean_generic(non_skewed, partitioned=True), *map(
        clean_generic, skewed
    )
    return customer_kpis(
        *silver_dfs, [clean_to_silver(df, GESTIONES) for df in contact_dfs]
    )
