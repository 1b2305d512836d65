"""Daily cash collections and suspected duplicate payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, to_cents, total
from dunlake.sources.portfolio import open_portfolio


def deduplicate_calendar(calendario: DataFrame) -> DataFrame:
    """Return one row per non-null `fecha`. A date is a business day if any of its rows has `es_habil` set."""
    return (
        calendario.filter(F.col("fecha").isNotNull())
        .groupBy("fecha")
        .agg(F.bool_or("es_habil").alias("es_habil"))
    )


def compute_daily_cash(pagos: DataFrame, calendario: DataFrame) -> DataFrame:
    """Aggregate payments per calendar date, with month-to-date and rolling seven-day totals.

    Each daily total is exploded to the dates it contributes to (at most 31). This counts payments on dates
    missing from the calendar and avoids an unpartitioned window over the whole series.
    """
    payment_date = F.col("fecha_pago")
    calendar_date = F.col("fecha")
    daily_totals = pagos.groupBy(payment_date).agg(
        F.count_distinct("payment_id").alias("payments"),
        F.count_distinct("customer_id").alias("payers"),
        F.sum(to_cents("monto_pago")).alias("cents"),
    )
    max_age_days = F.greatest(
        F.datediff(F.last_day(payment_date), payment_date), F.lit(6)
    )
    exploded_totals = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), max_age_days))
    )

    age_days, cents = F.col("age"), F.col("cents")
    return (
        deduplicate_calendar(calendario)
        .join(
            exploded_totals.withColumn("fecha", F.date_add(payment_date, age_days)),
            "fecha",
            "left",
        )
        .groupBy("fecha", "es_habil")
        .agg(
            total(F.when(age_days == 0, F.col("payments"))).alias("num_pagos"),
            total(F.when(age_days == 0, F.col("payers"))).alias("num_clientes"),
            from_cents(total(F.when(age_days == 0, cents))).alias("total_pagado"),
            from_cents(
                total(F.when(age_days < F.dayofmonth(calendar_date), cents))
            ).alias("month_to_date"),
            from_cents(total(F.when(age_days < 7, cents))).alias("last_7_days"),
        )
    )


def daily_collections_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Report cash collected per calendar date, with month-to-date and rolling seven-day totals."""
    tables = open_portfolio(spark, source)
    return compute_daily_cash(tables.pagos, tables.calendario)


def find_duplicate_payments(pagos: DataFrame) -> DataFrame:
    """Find groups of positive payments with the same customer, debt, date and amount, but different ids."""
    cents = F.col("cents")
    id_count = F.count_distinct("payment_id")
    return (
        pagos.withColumn("cents", to_cents("monto_pago"))
        .filter((cents > 0) & F.col("fecha_pago").isNotNull())
        .groupBy("customer_id", "debt_id", "fecha_pago", "cents")
        .agg(
            from_cents(cents).alias("monto_pago"),
            id_count.alias("num_payment_ids"),
            F.min("payment_id").alias("first_payment_id"),
            F.max("payment_id").alias("last_payment_id"),
            from_cents(cents * (id_count - 1)).alias("excess_amount"),
        )
        .filter(F.col("num_payment_ids") > 1)
        .drop("cents")
    )


def suspected_double_payments(spark: SparkSession, source: str) -> DataFrame:
    """Report payments likely posted twice under different ids, which deduplication and distinct counts miss."""
    return find_duplicate_payments(open_portfolio(spark, source).pagos)
