"""Compliance checks for collection contacts.

Contacts are aggregated by day before windowing by customer, so each window partition has at most one row per
date, even for a high-volume account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, to_cents, total
from dunlake.operators.combine import union_by_name
from dunlake.sources.portfolio import open_portfolio


def find_frequency_breaches(gestiones: DataFrame, limit: int) -> DataFrame:
    """Return the days on which a customer's rolling 7-day attempt count exceeds `limit`.

    Attempts are counted as distinct `gestion_id` values per day, so duplicate rows cause no false positives.
    """
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("fecha"))
        .rangeBetween(-6, 0)
    )
    return (
        gestiones.filter(F.col("fecha_gestion").isNotNull())
        .groupBy("customer_id", F.col("fecha_gestion").alias("fecha"))
        .agg(F.count_distinct("gestion_id").alias("attempts_that_day"))
        .withColumn("attempts_7_days", F.sum("attempts_that_day").over(rolling_window))
        .filter(F.col("attempts_7_days") > limit)
    )


def contact_frequency_breaches(
    spark: SparkSession, source: str, limit: int = 7
) -> DataFrame:
    """Report the days on which contacts with a customer exceeded the 7-day limit."""
    return find_frequency_breaches(open_portfolio(spark, source).gestiones, limit)


def find_contacts_while_paid_up(
    gestiones: DataFrame, deuda: DataFrame, pagos: DataFrame, notice_days: int
) -> DataFrame:
    """Return the days on which a customer was contacted although earlier payments covered all amounts due.

    Contact is allowed from `notice_days` before a debt's due date. Undated debts and payments go into the opening
    balance, as in account statements. A payment on the day of a contact is treated as made after the contact.
    Input rows are deduplicated.
    """
    effective_date = F.coalesce(
        F.date_sub("fecha_vencimiento", notice_days),
        F.date_add("fecha_pago", 1),
        "fecha_gestion",
    )
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    net_cents = total(to_cents("monto_deuda")) - total(to_cents("monto_pago"))
    return (
        union_by_name(deuda, pagos, gestiones)
        .distinct()
        .groupBy("customer_id", effective_date.alias("fecha"))
        .agg(F.count("fecha_gestion").alias("num_gestiones"), net_cents.alias("net"))
        .select(
            "customer_id",
            "fecha",
            "num_gestiones",
            from_cents(F.sum("net").over(running_window)).alias("balance"),
        )
        .filter((F.col("num_gestiones") > 0) & (F.col("balance") <= 0))
    )


def contacts_without_arrears(
    spark: SparkSession, source: str, notice_days: int = 15
) -> DataFrame:
    """Report the days on which a customer was contacted with no balance due."""
    tables = open_portfolio(spark, source)
    return find_contacts_while_paid_up(
        tables.gestiones, tables.deuda, tables.pagos, notice_days
    )
