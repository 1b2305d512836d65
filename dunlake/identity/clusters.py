"""Cluster customer IDs linked by a shared national ID or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, to_cents, total
from dunlake.functions.text import extract_digits
from dunlake.operators.combine import lookup
from dunlake.operators.components import connected_components
from dunlake.sources.portfolio import open_portfolio

IDENTIFIERS = ("dni", "telefono")
MIN_DIGITS = 8


def build_identity_edges(clientes: DataFrame) -> DataFrame:
    """Link customers sharing an identifier to their minimum customer ID, producing n edges instead of n^2.

    Identifiers are compared on digits only. Short values and placeholders such as 00000000 are ignored, and a
    national ID never matches a phone number.
    """
    digits = F.col("digits")
    is_valid = (F.length(digits) >= MIN_DIGITS) & (
        F.replace(digits, digits.substr(1, 1)) != ""
    )
    customer_identifiers = (
        clientes.unpivot("customer_id", list(IDENTIFIERS), "kind", "digits")
        .withColumn("digits", extract_digits(digits))
        .filter(is_valid)
    )
    shared_identifiers = (
        customer_identifiers.groupBy("kind", "digits")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") < F.col("last_holder"))
    )
    return lookup(
        customer_identifiers, shared_identifiers, ["kind", "digits"], "inner"
    ).select("customer_id", "first_holder")


def cluster_customers(clientes: DataFrame, deuda: DataFrame) -> DataFrame:
    """Return each customer ID with its cluster's ID (the minimum member ID), size and total debt."""
    components = connected_components(build_identity_edges(clientes)).withColumnRenamed(
        "node", "customer_id"
    )
    debt_totals = deuda.groupBy("customer_id").agg(
        F.sum(to_cents("monto_deuda")).alias("cents")
    )
    members = (
        clientes.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
        )
    )
    cluster_stats = (
        members.join(debt_totals, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            from_cents(total("cents")).alias("cluster_deuda"),
        )
    )
    return lookup(members, cluster_stats, "cluster_id")


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers linked directly or transitively by national ID or phone, and sum their debt."""
    tables = open_portfolio(spark, source)
    return cluster_customers(tables.clientes, tables.deuda)
