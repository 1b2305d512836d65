"""Key audits: null keys, duplicate ids and orphaned foreign keys."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.concurrency import map_concurrently
from dunlake.functions.money import from_cents, to_cents, total
from dunlake.operators.combine import union_by_name
from dunlake.operators.spreading import split_by_key
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.records import from_records
from dunlake.tables import (
    CLIENTES,
    DEUDA,
    GESTIONES,
    PAGOS,
    PRODUCTOS,
    PROMESAS,
    TYPED_TABLES,
    TableSpec,
)

log = logging.getLogger(__name__)

# (parent table, child tables that reference its id, optional owner column that must also match)
_FOREIGN_KEYS = (
    (CLIENTES, (DEUDA, PAGOS, GESTIONES, PROMESAS), None),
    (DEUDA, (PAGOS, PROMESAS), "customer_id"),
    (PRODUCTOS, (DEUDA,), None),
)


def count_null_keys(df: DataFrame, table_name: str, keys: Iterable[str]) -> DataFrame:
    """Return one row per key column with the table size and its null count. Keys missing from `df` are ignored."""
    key_columns = [key for key in dict.fromkeys(keys) if key in df.columns]
    null_counts = F.map_from_arrays(
        F.lit(key_columns).cast("array<string>"),
        F.array(*[F.count_if(F.col(key).isNull()) for key in key_columns]).cast(
            "array<long>"
        ),
    )
    return (
        df.agg(F.count("*").alias("num_rows"), null_counts.alias("nulls"))
        .select("num_rows", F.explode("nulls").alias("key_column", "null_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            "key_column",
            "num_rows",
            F.lit(len(df.columns)).alias("num_columns"),
            "null_rows",
            (F.col("null_rows") > 0).alias("warned"),
        )
    )


def audit_null_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count null required keys in the extracts before cleaning drops those rows, and warn for each affected column."""
    tables = open_portfolio(spark, source)
    audit_df = union_by_name(
        *[
            count_null_keys(tables.raw(table), table.name, table.required)
            for table in TYPED_TABLES
        ]
    )
    audit_rows = audit_df.collect()
    for row in audit_rows:
        if row.warned:
            log.warning(
                "%s has %d rows with a null %s",
                row.table_name,
                row.null_rows,
                row.key_column,
            )
    return from_records(spark, audit_rows, audit_df.schema.toDDL())


def find_duplicate_ids(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return duplicate Silver ids with their number of distinct versions and the excess amount they add to totals."""
    return union_by_name(
        *[_count_duplicates(split_df, table) for split_df in split_by_key(df, table.id)]
    )


def _count_duplicates(df: DataFrame, table: TableSpec) -> DataFrame:
    cents = to_cents(table.amount) if table.amount else F.lit(None).cast("long")
    versions_df = df.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    return (
        versions_df.groupBy(table.id)
        .agg(
            F.lit(table.name).alias("table_name"),
            # Use min(), not the grouping column, or Spark runs matching partitions of all unioned tables in one task.
            F.min(table.id).alias("record_id"),
            F.sum("copies").alias("num_rows"),
            F.count("*").alias("num_versions"),
            (F.count("*") > 1).alias("conflicting"),
            from_cents(F.sum(cents * F.col("copies")) - F.max(cents)).alias(
                "excess_amount"
            ),
        )
        .filter(F.col("num_rows") > 1)
        .drop(table.id)
    )


def duplicate_id_audit(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate ids in Silver, distinguishing exact duplicates from conflicting versions."""
    tables = open_portfolio(spark, source)
    return union_by_name(
        *map_concurrently(
            spark,
            lambda table: find_duplicate_ids(tables.silver(table), table),
            TYPED_TABLES,
        )
    )


def check_foreign_key(
    parent_df: DataFrame,
    parent_name: str,
    child_dfs: Mapping[str, DataFrame],
    key: str,
    owner_column: str | None = None,
) -> DataFrame:
    """Count, per child table, rows with a null or orphaned `key`, or an `owner_column` that differs from the parent's.

    The parent and all children are unioned and counted by key in one aggregation. This avoids a join, and
    partial aggregation reduces a hot key to one row per map task.
    """
    group_columns = [key, owner_column] if owner_column else [key]
    in_parent = F.col("known")
    has_key = F.col(key).isNotNull()
    keys_df = union_by_name(
        parent_df.select(*group_columns, F.lit(True).alias("known")),
        *[
            df.select(
                *group_columns, F.lit(False).alias("known"), F.lit(1).alias(child)
            )
            for child, df in child_dfs.items()
        ],
    )
    key_aggs = [
        F.bool_or(in_parent).alias("known"),
        *[F.sum(child).alias(child) for child in child_dfs],
    ]
    key_counts_df = keys_df.groupBy(*group_columns).agg(*key_aggs)
    if owner_column:
        owner_mismatch_aggs = [
            F.sum(F.when(~in_parent, F.col(child))).alias(f"unowned_{child}")
            for child in child_dfs
        ]
        key_counts_df = key_counts_df.groupBy(key).agg(*key_aggs, *owner_mismatch_aggs)

    def build_child_metrics(child: str) -> Column:
        row_count = F.col(child)
        owner_mismatch_count = (
            total(F.when(in_parent, F.col(f"unowned_{child}")))
            if owner_column
            else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(child).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.lit(parent_name).alias("parent_table"),
            total(row_count).alias("num_rows"),
            total(F.when(~has_key, row_count)).alias("null_rows"),
            total(F.when(has_key & ~in_parent, row_count)).alias("orphan_rows"),
            F.count_if(has_key & ~in_parent & (row_count > 0)).alias("orphan_ids"),
            owner_mismatch_count.alias("other_customer_rows"),
        )

    return key_counts_df.agg(
        F.array(*map(build_child_metrics, child_dfs)).alias("findings")
    ).select(F.inline("findings"))


def referential_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows that reference an unknown customer, debt or product, or another customer's debt."""
    tables = open_portfolio(spark, source)
    silver_dfs = {table.name: tables.silver(table) for table in TYPED_TABLES}
    audit_dfs = []
    for parent, children, owner_column in _FOREIGN_KEYS:
        child_dfs = {child.name: silver_dfs[child.name] for child in children}
        audit_dfs.append(
            check_foreign_key(
                silver_dfs[parent.name], parent.name, child_dfs, parent.id, owner_column
            )
        )
    return union_by_name(*audit_dfs)
