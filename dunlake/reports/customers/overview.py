"""Portfolio overview: repayment status, balance concentration and changes since the last refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, safe_divide
from dunlake.operators.ordering import number_rows
from dunlake.reports.customers.totals import compute_customer_totals
from dunlake.sources.portfolio import open_portfolio


def summarize_standings(totals: DataFrame) -> DataFrame:
    """Aggregate `compute_customer_totals` output by repayment status (`standing`), with a grand total row `all`."""
    owed = F.col("owed_cents")
    paid = F.col("paid_cents")
    balance = F.col("balance_cents")
    standing = (
        F.when(owed <= 0, "no_debt")
        .when(balance < 0, "overpaid")
        .when(balance == 0, "settled")
        .when(paid <= 0, "unpaid")
        .otherwise("partly_paid")
    )
    return (
        totals.withColumn("standing", F.explode(F.array(standing, F.lit("all"))))
        .groupBy("standing")
        .agg(
            F.count("*").alias("num_clientes"),
            F.count_if(F.col("num_gestiones") == 0).alias("never_contacted"),
            from_cents(F.sum(owed)).alias("total_deuda"),
            from_cents(F.sum(paid)).alias("total_pagado"),
            from_cents(F.sum(balance)).alias("deuda_pendiente"),
            F.sum("num_gestiones").alias("num_gestiones"),
            safe_divide(F.sum(paid), F.sum(owed)).alias("tasa_recuperacion"),
        )
    )


def portfolio_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize customers, debt, recovery and contact coverage by repayment status."""
    tables = open_portfolio(spark, source)
    return summarize_standings(
        compute_customer_totals(
            tables.clientes, tables.deuda, tables.pagos, tables.gestiones
        )
    )


def compute_balance_deciles(totals: DataFrame) -> DataFrame:
    """Compute exact deciles of customers with a positive balance, largest balances first."""
    debtors = totals.filter(F.col("balance_cents") > 0).select(
        "customer_id", "balance_cents"
    )
    ranked, num_debtors = number_rows(
        debtors, [F.desc("balance_cents"), "customer_id"], "place"
    )
    deciles = ranked.groupBy(
        F.expr(f"int(10 * (place - 1) div {max(num_debtors, 1)}) + 1").alias("decile")
    ).agg(
        F.count("*").alias("num_clientes"),
        from_cents(F.min("balance_cents")).alias("min_balance"),
        from_cents(F.max("balance_cents")).alias("max_balance"),
        F.sum("balance_cents").alias("cents"),
    )

    # Aggregate the ten deciles into one row so each can compute its shares from the cumulative totals.
    cumulative_cents = [
        F.sum(F.when(F.col("decile") <= decile, F.col("cents")))
        for decile in range(1, 11)
    ]
    summary = deciles.agg(
        F.collect_list(F.struct("*")).alias("deciles"),
        F.array(*cumulative_cents).alias("through"),
    )
    total_cents = F.element_at("through", 10)
    return summary.select("through", F.inline("deciles")).select(
        "decile",
        "num_clientes",
        "min_balance",
        "max_balance",
        from_cents("cents").alias("total_balance"),
        (F.col("cents") / total_cents).alias("balance_share"),
        (F.element_at("through", F.col("decile")) / total_cents).alias(
            "cumulative_share"
        ),
    )


def balance_concentration_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Report each debtor decile's share of the outstanding balance."""
    tables = open_portfolio(spark, source)
    return compute_balance_deciles(
        compute_customer_totals(tables.clientes, tables.deuda, tables.pagos)
    )


def find_changed_customers(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Diff two `compute_customer_totals` snapshots for new customers and changed balances or contact counts."""

    def select_metrics(totals: DataFrame, alias: str) -> DataFrame:
        return totals.select(
            "customer_id", F.struct("balance_cents", "num_gestiones").alias(alias)
        )

    return (
        select_metrics(new_totals, "new")
        .join(select_metrics(old_totals, "old"), "customer_id", "left")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            "customer_id",
            F.when(F.col("old").isNull(), "new")
            .otherwise("changed")
            .alias("change_type"),
            from_cents("old.balance_cents").alias("old_balance"),
            from_cents("new.balance_cents").alias("new_balance"),
            F.col("old.num_gestiones").alias("old_contacts"),
            F.col("new.num_gestiones").alias("new_contacts"),
        )
    )


def changes_since(spark: SparkSession, source: str, earlier_source: str) -> DataFrame:
    """Report customers added or changed since an earlier extract, which the Gold layer does not track."""
    portfolios = open_portfolio(spark, earlier_source), open_portfolio(spark, source)
    return find_changed_customers(
        *[
            compute_customer_totals(p.clientes, p.deuda, p.pagos, p.gestiones)
            for p in portfolios
        ]
    )
