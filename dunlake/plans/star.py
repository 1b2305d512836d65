"""Star schema for dashboards: customer, product and date dimensions, and four fact tables.

Every dimension has one unknown member, to which null and unmatched foreign keys are mapped. Dashboards can therefore
use inner joins without losing any Silver rows. Surrogate keys are regenerated on every build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.functions.money import from_cents, to_cents, total
from dunlake.lake import Lake
from dunlake.operators.combine import hint_hash_join, lookup, union_by_name
from dunlake.operators.spreading import split_by_key
from dunlake.reports.payments.cash import deduplicate_calendar
from dunlake.sources.parquet import overwrite_with_audit, read_table
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.tables import DEUDA, GESTIONES, PAGOS, PROMESAS, TableSpec

UNKNOWN_MEMBER_KEY = 0

# Dimension name -> (surrogate key, natural key that facts are joined on).
DIMENSIONS = {
    "dim_cliente": ("customer_key", "customer_id"),
    "dim_producto": ("product_key", "product_id"),
    "dim_fecha": ("day_key", "fecha"),
}
FACTS = (DEUDA, PAGOS, PROMESAS, GESTIONES)


class StarSchemaIntegrityError(RuntimeError):
    """Raised when a dimension has a duplicate key or a fact references a missing dimension member."""


def build_dimension_members(tables: Portfolio) -> dict[str, DataFrame]:
    """Build the known members of each dimension. Customers use their latest record, excluding phone and address."""
    latest_record = F.max(F.struct("fecha_registro", "dni", "nombre")).alias("latest")
    product_aggs = [F.min(name).alias(name) for name in ("producto", "categoria")]
    date_attributes = {
        "month_start": F.trunc("fecha", "month"),
        "anio": F.year("fecha"),
        "weekday": F.weekday("fecha"),
    }
    return {
        "dim_cliente": tables.clientes.groupBy("customer_id")
        .agg(latest_record)
        .select("customer_id", "latest.*"),
        "dim_producto": tables.productos.groupBy("product_id").agg(*product_aggs),
        "dim_fecha": deduplicate_calendar(tables.calendario)
        .dropna(subset="fecha")
        .withColumns(date_attributes),
    }


def build_fact_table(
    tables: Portfolio, table: TableSpec, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Add dimension surrogate keys to a Silver table. Payments and promises inherit their debt's product."""
    fact_df = tables.silver(table).withColumnRenamed(table.date, "fecha")
    if table is GESTIONES:
        fact_df = fact_df.withColumn("product_id", F.lit(None).cast("long"))
    elif table is not DEUDA:
        debt_products_df = tables.deuda.groupBy("debt_id").agg(
            F.min("product_id").alias("product_id")
        )
        fact_df = lookup(fact_df, debt_products_df.hint("shuffle_hash"), "debt_id")
    for name, (surrogate_key, natural_key) in DIMENSIONS.items():
        fact_df = lookup(
            fact_df,
            hint_hash_join(dimensions[name].select(surrogate_key, natural_key)),
            natural_key,
        ).fillna({surrogate_key: UNKNOWN_MEMBER_KEY})
    return (
        fact_df.withColumn(table.amount, from_cents(to_cents(table.amount)))
        if table.amount
        else fact_df
    )


def validate_star_schema(dimensions: dict[str, DataFrame], facts_df: DataFrame) -> None:
    """Raise `StarSchemaIntegrityError` unless every key in a dimension or fact matches exactly one dimension member."""
    key_dfs = [
        df.select(
            F.lit(name).alias("dimension"),
            F.col(surrogate_key).alias("key"),
            F.lit(member_count).alias("members"),
        )
        for name, (surrogate_key, _) in DIMENSIONS.items()
        for df, member_count in ((dimensions[name], 1), (facts_df, 0))
    ]
    member_counts_df = (
        union_by_name(*key_dfs)
        .groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"))
    )
    if violation := member_counts_df.filter("members <> 1").first():
        raise StarSchemaIntegrityError(
            f"{violation.dimension} has {violation.members} members with key {violation.key}"
        )


def aggregate_facts(dimensions: dict[str, DataFrame], facts_df: DataFrame) -> DataFrame:
    """Aggregate the facts of a validated star schema by table, month, category and known-customer flag.

    Facts are pre-aggregated per customer in tasks of bounded size, so a plain count gives the distinct customers.
    """
    group_columns = ["fact_table", "month_start", "categoria"]
    months_df = hint_hash_join(dimensions["dim_fecha"].select("day_key", "month_start"))
    categories_df = hint_hash_join(
        dimensions["dim_producto"].select("product_key", "categoria")
    )
    is_known_customer = F.col("customer_id").isNotNull().alias("known_customer")
    customers_df = dimensions["dim_cliente"].select("customer_key", is_known_customer)

    def aggregate_by_customer(split_df: DataFrame) -> DataFrame:
        return (
            split_df.join(months_df, "day_key")
            .join(categories_df, "product_key")
            .groupBy("customer_key", *group_columns)
            .agg(F.count("*").alias("num_rows"), F.sum("cents").alias("cents"))
            .join(customers_df, "customer_key")
        )

    return (
        union_by_name(
            *map(aggregate_by_customer, split_by_key(facts_df, "customer_key"))
        )
        .groupBy(*group_columns, "known_customer")
        .agg(
            total("num_rows").alias("num_rows"),
            F.count("*").alias("num_clientes"),
            from_cents(total("cents")).alias("amount"),
        )
    )


def dashboard_star_schema(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the star schema in Gold and aggregate the stored facts by month, category and known-customer flag."""
    tables = open_portfolio(spark, source)
    lake = Lake.at_or_scratch(spark, lake_root)
    members = build_dimension_members(tables)

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        overwrite_with_audit(df, lake.gold(name))
        return read_table(spark, lake.gold(name), df.schema)

    def write_dimension(name: str) -> DataFrame:
        surrogate_key, _ = DIMENSIONS[name]
        keyed_df = members[name].withColumn(
            surrogate_key, F.monotonically_increasing_id() + UNKNOWN_MEMBER_KEY + 1
        )
        return write_and_reload(
            name,
            union_by_name(
                spark.range(
                    UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
                ).toDF(surrogate_key),
                keyed_df,
            ),
        )

    def write_fact(table: TableSpec) -> DataFrame:
        fact_df = write_and_reload(
            f"fact_{table.name}", build_fact_table(tables, table, dimensions)
        )
        cents = to_cents(table.amount) if table.amount else F.lit(0)
        surrogate_keys = [key for key, _ in DIMENSIONS.values()]
        return fact_df.select(
            F.lit(table.name).alias("fact_table"), *surrogate_keys, cents.alias("cents")
        )

    dimensions = dict(
        zip(DIMENSIONS, map_concurrently(spark, write_dimension, DIMENSIONS))
    )
    facts_df = union_by_name(*map_concurrently(spark, write_fact, FACTS))
    validate_star_schema(dimensions, facts_df)
    return aggregate_facts(dimensions, facts_df)
