from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from dunlake.kpis.customer import customer_kpis, kpi_cliente_deduplicated
from dunlake.operators import spreading
from dunlake.operators.cleaning import clean_to_silver, clean_generic
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.records import from_records
from dunlake.tables import CLIENTES, DEUDA, GESTIONES, PAGOS
from tests.support import assert_rows_equal, final_plan, settings, write_extracts


def compute_reference_kpis(spark, source):
    tables = open_portfolio(spark, source)
    return customer_kpis(
        *[
            clean_to_silver(tables.raw(table).distinct(), table)
            for table in (CLIENTES, DEUDA, PAGOS, GESTIONES)
        ]
    )


def count_shuffles_by(df, column: str) -> int:
    return len(re.findall(rf"Exchange hashpartitioning\(.*{column}#", final_plan(df)))


def test_contacts_are_shuffled_once_by_customer(spark, portfolio, spread_out):
    # If the partition count equaled the core count, Spark would also skip the shuffle of the contacts rollup.
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                spark.sparkContext.defaultParallelism + 1
            )
        },
    ):
        kpis_df = kpi_cliente_deduplicated(spark, portfolio)
        assert count_shuffles_by(kpis_df, "canal") == 0
        # Shuffles: three each for debts and payments; one each for contacts, their rollup and customers; two for the join.
        assert final_plan(kpis_df).count("Exchange") == 11


def test_hot_key_is_repartitioned_by_row_without_changing_results(
    spark, awkward, spread_out, monkeypatch
):
    monkeypatch.setattr(spreading, "TASK_ROWS", 300)
    kpis_df = kpi_cliente_deduplicated(spark, awkward)
    assert count_shuffles_by(kpis_df, "gestion_id") == 1
    assert_rows_equal(kpis_df, compute_reference_kpis(spark, awkward))


def test_rows_buffered_multiple_times_use_smaller_partitions(spark, monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 3_000)
    df = spark.range(50_000).selectExpr("if(id < 10000, -1, id) AS key")
    regular_df, hot_df = spreading.split_by_key(df, "key", times_held=3)
    partition_sizes = [
        row["count"]
        for row in regular_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1_200
    assert sum(partition_sizes) + hot_df.count() == 50_000


def test_csv_extracts_are_parsed_once(spark, lake_root, monkeypatch):
    monkeypatch.setattr(
        spreading,
        "measure_keys",
        lambda *_, **__: pytest.fail("an extra pass over CSV"),
    )
    kpis_df = kpi_cliente_deduplicated(spark, lake_root)
    assert final_plan(kpis_df).count("FileScan") == 4
    assert_rows_equal(kpis_df, compute_reference_kpis(spark, lake_root))


def test_partitioned_deduplication_matches_distinct_without_extra_shuffle(spark):
    records = [
        (code, amount)
        for code in (None, "", " ", "a", "A")
        for amount in (None, 0.0, -0.0, float("nan"), 1.5)
    ]
    raw_df = from_records(spark, records * 2, "` Cod.A` string, copies double")
    deduplicated_df = clean_generic(raw_df.repartition(3, "` Cod.A`"), partitioned=True)
    assert final_plan(deduplicated_df).count("Exchange") == 1
    assert deduplicated_df.columns == ["cod.a", "copies"]
    assert_rows_equal(deduplicated_df, raw_df.distinct())


def test_removes_only_exact_duplicate_facts(spark, tmp_path, spread_out):
    customers = [
        (customer_id, None, None, None, None, None) for customer_id in (1, 2, 3, None)
    ]
    payments = [
        (1, None, 1, 5.0, None),
        (1, None, 1, 7.0, None),
        (1, None, 2, None, None),
        (None, 1, 1, 9.0, None),
    ]
    contacts = [
        (1, 1, "promesa", "sms", "2024-02-01"),
        (1, 1, "promesa", "sms", "01/02/2024"),
        (1, 1, "promesa", " SMS", "2024-02-01"),
        (1, 2, "promesa", "sms", None),
        (2, 1, None, None, None),
        (2, 1, "", "", ""),
        (None, 1, "promesa", "email", "2025-01-01"),
        (3, None, "promesa", "email", "2025-01-01"),
    ]
    folder = write_extracts(
        tmp_path,
        clientes=customers * 2,
        pagos=payments * 2,
        gestiones_cobranza=contacts * 3,
    )
    kpi_columns = (
        "num_deudas",
        "total_pagado",
        "num_pagos",
        "num_gestiones",
        "num_canales",
        "ultima_gestion",
    )
    assert_rows_equal(
        kpi_cliente_deduplicated(spark, folder).select("customer_id", *kpi_columns),
        [
            (1, None, 12.0, 1, 5, 2, date(2024, 2, 1)),
            (2, None, 0.0, 1, 1, 1, None),
            (3, None, 0.0, None, 0, 0, None),
        ],
    )
