from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pytest

from dunlake.kpis.customer import customer_kpis
from dunlake.lake import Lake
from dunlake.models.forecast import daily_collections_forecast
from dunlake.plans.generic import ingest_and_deduplicate
from dunlake.plans.gold import count_gold_rows
from dunlake.plans.refresh import refresh_lake
from dunlake.plans.silver import write_silver
from dunlake.reports.customers.overview import portfolio_summary
from dunlake.reports.customers.worklist import collection_worklist
from dunlake.reports.payments.cash import daily_collections_calendar
from dunlake.sources.parquet import IncompleteWriteError, read_table
from dunlake.sources.portfolio import RefreshedLake, open_portfolio
from dunlake.tables import PAGOS, TYPED_TABLES
from tests.samples import SMALL_CATEGORY_KPIS, SMALL_CUSTOMER_KPIS, SMALL_DELIVERY
from tests.support import assert_rows_equal, final_plan, settings, write_files

EXPECTED_MANIFEST = [
    ("silver", "clientes", 6, 6, 0, None),
    ("silver", "deuda", 7, 6, 0, 600.0),
    ("silver", "pagos", 5, 5, 0, 185.0),
    ("silver", "gestiones_cobranza", 4, 5, 0, None),
    ("silver", "productos", 5, 3, 0, None),
    ("silver", "promesas_pago", 1, 5, 0, 60.0),
    ("gold", "kpi_cliente", 6, 16, 0, 345.0),
    ("gold", "kpi_deuda_categoria", 4, 3, 1, 800.0),
]


def test_refresh_writes_expected_tables(spark, lake_root, either_mode, caplog):
    with caplog.at_level(logging.WARNING):
        assert_rows_equal(refresh_lake(spark, lake_root), EXPECTED_MANIFEST)

    lake = Lake(lake_root)
    assert_rows_equal(read_table(spark, lake.gold("kpi_cliente")), SMALL_CUSTOMER_KPIS)
    assert_rows_equal(
        read_table(spark, lake.gold("kpi_deuda_categoria")), SMALL_CATEGORY_KPIS
    )
    assert_rows_equal(
        read_table(spark, lake.silver("promesas_pago")),
        [(40, 1, None, 60.0, date(2024, 3, 31))],
    )
    assert [
        message.rpartition("/")[2]
        for message in caplog.messages
        if "with a null" in message
    ] == ["kpi_deuda_categoria has 1 rows with a null categoria"]


def test_refresh_is_idempotent(spark, lake_root):
    refresh_lake(spark, lake_root)
    assert_rows_equal(refresh_lake(spark, f"file://{lake_root}/"), EXPECTED_MANIFEST)
    assert_rows_equal(
        count_gold_rows(spark, Lake(lake_root).gold_root),
        [("kpi_cliente", 6), ("kpi_deuda_categoria", 4)],
    )
    assert type(open_portfolio(spark, lake_root)) is RefreshedLake


def test_report_rejects_incomplete_write_until_next_refresh(spark, lake_root):
    refresh_lake(spark, lake_root)
    failing_df = (
        open_portfolio(spark, lake_root)
        .raw(PAGOS)
        .filter("assert_true(payment_id < 22, 'disk full') IS NULL")
    )
    with pytest.raises(Exception, match="disk full"):
        write_silver(failing_df, PAGOS, Lake(lake_root))
    with pytest.raises(IncompleteWriteError, match="pagos"):
        portfolio_summary(spark, lake_root)

    refresh_lake(spark, lake_root)
    assert (
        portfolio_summary(spark, lake_root)
        .filter("standing = 'all'")
        .first()
        .total_pagado
        == 185
    )


def test_reports_read_agents_and_calendar_from_generic_silver(
    spark, lake_root, tmp_path
):
    files = {
        "gestores.csv": "Activo,Gestor ID,Nombre,Equipo,Fecha Ingreso\nTrue,7,NA,a,\nFalse,6,NA,a,\n",
        "dim_calendario.csv": "Fecha,Año,Mes,Día,Hábil\n2024-02-01,2024,2,jueves,True\n",
    }
    ingest_and_deduplicate(
        spark,
        write_files(tmp_path / "raw", files),
        lake_root,
        ["gestores", "dim_calendario"],
    )
    refresh_lake(spark, lake_root)

    assert_rows_equal(
        collection_worklist(spark, lake_root).select("customer_id", "gestor_id"),
        [(1, 7), (5, 7)],
    )
    assert_rows_equal(
        daily_collections_calendar(spark, lake_root),
        [(date(2024, 2, 1), True, 1, 1, 50.0, 50.0, 50.0)],
    )
    assert daily_collections_forecast(spark, lake_root).count() == 28


def test_refresh_reads_extracts_outside_lake_root(spark, lake_root, tmp_path):
    assert_rows_equal(
        refresh_lake(spark, f"{tmp_path}/out", csv_folder=Lake(lake_root).bronze_root),
        EXPECTED_MANIFEST,
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "gold",
        "silver",
    ]


@pytest.mark.parametrize("missing", SMALL_DELIVERY)
def test_refresh_writes_nothing_when_extract_is_missing(spark, tmp_path, missing):
    root = write_files(
        tmp_path,
        {name: text for name, text in SMALL_DELIVERY.items() if name != missing},
    )
    with pytest.raises(FileNotFoundError, match=missing):
        refresh_lake(spark, root)
    assert [path.name for path in Path(root).iterdir()] == ["bronze"]


@pytest.mark.parametrize("root", [None, "", " "])
def test_refresh_requires_lake_root(spark, root):
    with pytest.raises(ValueError, match="lake root"):
        refresh_lake(spark, root)


def test_count_gold_rows_fails_on_missing_or_corrupt_table(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/kpi_cliente")
    with pytest.raises(FileNotFoundError, match="kpi_deuda_categoria"):
        count_gold_rows(spark, str(tmp_path))

    # Synthetic corrupt Parquet file.
    write_files(tmp_path, {"kpi_deuda_categoria/part-0.parquet": "not Parquet at all"})
    with pytest.raises(Exception, match="FOOTER"):
        count_gold_rows(spark, str(tmp_path))


@pytest.mark.parametrize("table", TYPED_TABLES, ids=lambda table: table.name)
def test_silver_cleaning_uses_predicate_pushdown_without_shuffle(
    spark, portfolio, table
):
    plan = final_plan(open_portfolio(spark, portfolio).silver(table))
    assert f"PushedFilters: [IsNotNull({table.id})" in plan
    assert "Exchange" not in plan


def test_customer_kpis_prunes_unused_columns(spark, portfolio):
    tables = open_portfolio(spark, portfolio)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            customer_kpis(tables.clientes, tables.deuda, tables.pagos, tables.gestiones)
        )
    assert plan.count("FileScan") == 4
    assert not any(
        column in plan
        for column in ("telefono", "direccion", "estado", "resultado", "product_id")
    )
