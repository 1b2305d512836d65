"""Fuzzy matching of customers on name and address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.text import fold_text
from dunlake.operators.combine import join_in_blocks
from dunlake.operators.similarity import SHINGLE_LENGTH, similar_pairs
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.scratch import materialize_to_parquet

_CUSTOMERS_PER_BLOCK = 100


def match_customers(clientes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct customer IDs whose best-matching rows meet `threshold`, with their exact similarity.

    Matching ignores case, accents and punctuation. Identical texts are hashed and compared only once, regardless
    of how many rows or customers share them. A single customer's texts are not compared with each other.
    """
    match_text = fold_text(F.concat("nombre", F.lit(" "), "direccion"))
    normalized = materialize_to_parquet(
        clientes.select("customer_id", match_text.alias("text")).distinct()
    )
    customer_texts = normalized.filter(F.length("text") >= SHINGLE_LENGTH)
    sole_customer_id = F.when(F.count("*") == 1, F.min("customer_id"))
    distinct_texts = customer_texts.groupBy("text").agg(
        F.count("*").alias("size"), sole_customer_id.alias("owner")
    )
    distinct_texts = materialize_to_parquet(
        distinct_texts.withColumn("text_id", F.monotonically_increasing_id())
    )
    customer_texts = customer_texts.join(distinct_texts, "text").select(
        "text_id", "size", "customer_id"
    )

    fuzzy_pairs = similar_pairs(distinct_texts, threshold).select(
        "a.text_id", "b.text_id", "b.size", "similarity"
    )
    exact_pairs = distinct_texts.filter(F.col("size") > 1).select(
        "text_id", "text_id", "size", F.lit(1.0)
    )
    pairs = fuzzy_pairs.union(exact_pairs).toDF(
        "own_text_id", "text_id", "size", "similarity"
    )
    left_matches = pairs.join(
        customer_texts.select("text_id", "customer_id").toDF("own_text_id", "guest_id"),
        "own_text_id",
    )

    left_id = F.col("guest_id")
    right_id = F.col("customer_id")
    return (
        join_in_blocks(
            left_matches, customer_texts, "text_id", "customer_id", _CUSTOMERS_PER_BLOCK
        )
        .filter(left_id != right_id)
        .groupBy(
            F.least(left_id, right_id).alias("customer_id_a"),
            F.greatest(left_id, right_id).alias("customer_id_b"),
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def customer_fuzzy_matches(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Find debtors registered under multiple IDs by fuzzy matching on name and address."""
    return match_customers(open_portfolio(spark, source).clientes, threshold)
