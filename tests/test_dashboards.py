"""Tests for the pre-publication audit and the star schema."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from dunlake.crosscheck import load_statement
from dunlake.lake import Lake
from dunlake.operators import spreading
from dunlake.operators.combine import MAX_BROADCAST_ROWS
from dunlake.plans.audited import attempt_publication, audit_and_publish
from dunlake.plans.star import (
    DIMENSIONS,
    UNKNOWN_MEMBER_KEY,
    StarSchemaIntegrityError,
    validate_star_schema,
    dashboard_star_schema,
    build_fact_table,
)
from dunlake.sources.parquet import read_table
from dunlake.sources.portfolio import open_portfolio
from dunlake.tables import PAGOS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    open_duckdb,
    final_plan,
    write_extracts,
)

# Synthetic customer record.
CUSTOMER = (1, "1", "Ana", "900", "Calle 1", None)


def test_audit_accepts_change_at_threshold_and_rejects_change_above_it(spark, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    database = f"test_{uuid.uuid4().hex}"

    def write_payment_extracts(amount):
        return write_extracts(
            tmp_path / str(amount),
            clientes=[CUSTOMER],
            pagos=[(1, None, 1, amount, None)],
        )

    audit_and_publish(spark, write_payment_extracts(100.0), lake.root, database)
    audit_and_publish(spark, write_payment_extracts(79.99), lake.root, database)
    with pytest.raises(ZeroDivisionError):
        attempt_publication(
            spark,
            open_portfolio(spark, write_payment_extracts(90.0)),
            lake,
            database,
            publish=lambda *_: 1 / 0,
        )
    assert_rows_equal(
        spark.table(f"{database}.kpi_cliente_bi").select("total_pagado"), [(100.0,)]
    )

    assert_rows_equal(
        audit_and_publish(
            spark, write_payment_extracts(120.0), lake.root, database
        ).select("attempt", "outcome", "reason"),
        [
            (1, "published", "within the limit"),
            (2, "rejected", "total_pagado would go from 100.00 to 79.99"),
            (3, "failed", "ZeroDivisionError: division by zero"),
            (4, "published", "within the limit"),
        ],
    )


def test_orphan_keys_map_to_unknown_member_and_integrity_violations_raise(
    spark, tmp_path
):
    lake = Lake(f"{tmp_path}/lake")
    source = write_extracts(
        tmp_path, clientes=[CUSTOMER] * 2, pagos=[(1, 5, 9, 2.0, "2025-01-01")]
    )
    assert_rows_equal(
        dashboard_star_schema(spark, source, lake.root),
        [("pagos", None, None, False, 1, 1, 2.0)],
    )

    dimensions = {name: read_table(spark, lake.gold(name)) for name in DIMENSIONS}
    facts_df = read_table(spark, lake.gold("fact_pagos"))
    customers_df = dimensions["dim_cliente"]
    assert_rows_equal(
        facts_df.select("customer_key", "product_key", "day_key"),
        [(UNKNOWN_MEMBER_KEY,) * 3],
    )
    assert customers_df.columns == [
        "customer_key",
        "customer_id",
        "fecha_registro",
        "dni",
        "nombre",
    ]
    for invalid_df, member_count in (
        (customers_df.union(customers_df), 2),
        (customers_df.limit(0), 0),
    ):
        with pytest.raises(
            StarSchemaIntegrityError, match=f"dim_cliente has {member_count} members"
        ):
            validate_star_schema(dimensions | {"dim_cliente": invalid_df}, facts_df)


def test_large_dimension_joins_avoid_sort_and_broadcast(spark, awkward, spread_out):
    ids_df = spark.range(MAX_BROADCAST_ROWS + 1)
    dimensions = {
        "dim_cliente": ids_df.selectExpr("id AS customer_key", "id AS customer_id"),
        "dim_producto": ids_df.selectExpr("id AS product_key", "id AS product_id"),
        "dim_fecha": ids_df.select(
            F.col("id").alias("day_key"), F.date_from_unix_date("id").alias("fecha")
        ),
    }
    plan = final_plan(
        build_fact_table(open_portfolio(spark, awkward), PAGOS, dimensions)
    )
    assert "Sort" not in plan and "Broadcast" not in plan


def test_hot_key_is_aggregated_separately_and_counted_as_one_customer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "TASK_ROWS", 50)
    clientes = [(customer_id, *CUSTOMER[1:]) for customer_id in (1, 2)]
    pagos = [
        (payment_id, None, customer_id, 1.0, None)
        for payment_id, customer_id in enumerate([1] * 40 + [2, 8, 9])
    ]
    source = write_extracts(tmp_path, clientes=clientes, pagos=pagos)
    totals_df = dashboard_star_schema(spark, source)
    assert_matches_sql(
        totals_df, open_duckdb(source), load_statement("plans/dashboard_star_schema")
    )
