from __future__ import annotations

import os
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from dunlake.lake import Lake
from dunlake.plans import publish, refresh
from dunlake.plans.refresh import refresh_lake
from dunlake.plans.silver import write_silver
from dunlake.sources import catalog
from dunlake.sources.parquet import IncompleteWriteError
from dunlake.tables import TYPED_TABLES
from tests.samples import SMALL_CATEGORY_KPIS, SMALL_CUSTOMER_KPIS, SMALL_DELIVERY
from tests.support import assert_rows_equal, write_files

EXTRACT_NAMES = [table.name for table in TYPED_TABLES]


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    """Patch `sleep` to record retry delays without waiting."""
    delays = []
    monkeypatch.setattr(publish, "sleep", delays.append)
    return delays


@pytest.fixture
def parsed(monkeypatch) -> list[str]:
    """Record the table name for each successful Silver write."""
    table_names = []

    def write_and_record(raw_df, table, lake):
        audit = write_silver(raw_df, table, lake)
        table_names.append(table.name)
        return audit

    monkeypatch.setattr(refresh, "write_silver", write_and_record)
    return table_names


def test_publish_creates_two_external_and_two_dashboard_tables(
    spark, lake_root, database, waits
):
    manifest = publish.refresh_and_publish(spark, lake_root, database)

    assert {
        table.name: table.tableType for table in spark.catalog.listTables(database)
    } == {
        "ext_kpi_cliente": "EXTERNAL",
        "ext_kpi_deuda_categoria": "EXTERNAL",
        "kpi_cliente_bi": "EXTERNAL",
        "kpi_deuda_categoria_bi": "EXTERNAL",
    }
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)
    assert manifest.count() == 8
    assert waits == []


def test_external_tables_track_gold_and_snapshots_require_refresh(
    spark, lake_root, tmp_path, database
):
    publish.refresh_and_publish(spark, lake_root, database)
    write_files(
        tmp_path / "lake", {"bronze/deuda.csv": "header\n1,1,4,5,2024-01-01,vigente\n"}
    )
    refresh_lake(spark, lake_root)
    publish.register_gold(spark, lake_root, database)

    assert_rows_equal(
        spark.table(f"{database}.ext_kpi_deuda_categoria"), [("HIPOTECA", 5.0, 1)]
    )
    assert_rows_equal(
        spark.table(f"{database}.kpi_deuda_categoria_bi"), SMALL_CATEGORY_KPIS
    )

    publish.snapshot_gold(spark, database)
    assert_rows_equal(
        spark.table(f"{database}.kpi_deuda_categoria_bi"), [("HIPOTECA", 5.0, 1)]
    )
    assert spark.table(f"{database}.kpi_cliente_bi").count() == len(SMALL_CUSTOMER_KPIS)


@pytest.mark.parametrize("stop_after", ["pagos", "kpi_deuda_categoria"])
def test_retry_after_failure_produces_same_result(
    spark, lake_root, database, waits, stop_after
):
    def fail_first_attempt(write_result):
        assert not spark.catalog.databaseExists(database)
        if write_result.table_name == stop_after and not waits:
            raise OSError("storage went away")

    publish.refresh_and_publish(
        spark, lake_root, database, timedelta(seconds=7), fail_first_attempt
    )

    assert waits == [7]
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)
    assert_rows_equal(
        spark.table(f"{database}.kpi_deuda_categoria_bi"), SMALL_CATEGORY_KPIS
    )


def test_retry_writes_only_failed_silver_table(
    spark, lake_root, database, waits, parsed, monkeypatch
):
    original_write = refresh.write_silver

    def fail_payments_once(raw_df, table, lake):
        if table.name == "pagos" and not waits:
            raw_df = raw_df.filter("assert_true(payment_id < 22, 'disk full') IS NULL")
        return original_write(raw_df, table, lake)

    monkeypatch.setattr(refresh, "write_silver", fail_payments_once)
    write_files(Path(lake_root), {"bronze/promesas_pago.csv": "header\n"})
    manifest = publish.refresh_and_publish(spark, lake_root, database)

    assert waits == [180]
    assert sorted(parsed) == sorted(EXTRACT_NAMES)
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)
    assert_rows_equal(manifest, refresh_lake(spark, lake_root))


def test_retry_rebuilds_tables_changed_during_delay(
    spark, tmp_path, database, parsed, monkeypatch
):
    multipart_files = {
        name.replace("deuda.csv", "deuda.csv/part-0"): text
        for name, text in SMALL_DELIVERY.items()
    }
    lake = Lake(write_files(tmp_path, multipart_files))
    failures = [OSError("storage went away")]

    def fail_once(write_result):
        if write_result.table_name == "kpi_deuda_categoria" and failures:
            raise failures.pop()

    def modify_files(_):
        same_size_csv = SMALL_DELIVERY["bronze/productos.csv"].replace(
            "Hipoteca", "Vivienda"
        )
        new_part = "header\n90,9,4,5,2024-01-01,vigente\n"
        write_files(
            tmp_path,
            {
                "bronze/productos.csv": same_size_csv,
                "bronze/deuda.csv/part-1": new_part,
            },
        )
        next(Path(lake.silver("pagos")).glob("part-*")).write_bytes(b"")

    monkeypatch.setattr(publish, "sleep", modify_files)
    publish.refresh_and_publish(spark, lake.root, database, on_written=fail_once)

    assert sorted(parsed) == sorted([*EXTRACT_NAMES, "deuda", "pagos", "productos"])
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)
    assert_rows_equal(
        spark.table(f"{database}.kpi_deuda_categoria_bi"),
        [*SMALL_CATEGORY_KPIS, ("VIVIENDA", 5.0, 1)],
    )


def test_callback_can_reject_reused_table_on_retry(spark, lake_root, database, waits):
    def reject_payments(write_result):
        if write_result.table_name == "pagos":
            raise ValueError("too few payments")

    with pytest.raises(ValueError, match="too few payments"):
        publish.refresh_and_publish(
            spark, lake_root, database, on_written=reject_payments
        )
    assert waits == [180]
    assert not spark.catalog.databaseExists(database)


def test_second_failure_aborts_without_publishing(spark, tmp_path, database, waits):
    with pytest.raises(FileNotFoundError):
        publish.refresh_and_publish(spark, str(tmp_path), database)
    assert waits == [180]
    assert not spark.catalog.databaseExists(database)


def test_registration_raises_on_missing_gold_folder(spark, lake_root, database):
    with pytest.raises(FileNotFoundError, match="kpi_cliente"):
        publish.register_gold(spark, lake_root, database)


def test_snapshots_stop_at_first_error(spark, lake_root, database):
    refresh_lake(spark, lake_root)
    publish.register_gold(spark, lake_root, database)
    spark.sql(f"DROP TABLE {database}.ext_kpi_cliente")

    with pytest.raises(AnalysisException):
        publish.snapshot_gold(spark, database)
    assert not spark.catalog.tableExists(f"{database}.kpi_deuda_categoria_bi")


def test_relative_root_with_spaces_can_be_republished(
    spark, tmp_path, database, waits, caplog
):
    root = os.path.relpath(write_files(tmp_path / "cartera año 2025", SMALL_DELIVERY))
    publish.refresh_and_publish(spark, root, database)
    publish.refresh_and_publish(spark, root, database)

    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)
    assert "stays registered" not in caplog.text
    assert [path.name for path in tmp_path.iterdir()] == ["cartera año 2025"]


def test_failed_snapshot_preserves_existing_rows_and_new_session_can_publish(
    spark, lake_root, database, waits
):
    publish.refresh_and_publish(spark, lake_root, database)
    failing_df = spark.table(f"{database}.ext_kpi_cliente").filter(
        "assert_true(customer_id < 5, 'disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        catalog.publish_snapshot(failing_df, database, "kpi_cliente_bi")
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)

    # Simulate a new session: the in-memory catalog has no tables, but all their data files still exist.
    for table in spark.catalog.listTables(database):
        spark.sql(f"DROP TABLE {database}.{table.name}")
    publish.register_gold(spark, lake_root, database)
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), SMALL_CUSTOMER_KPIS)

    write_files(Path(lake_root), {"bronze/clientes.csv": "header\n1\n"})
    publish.refresh_and_publish(spark, lake_root, database)
    assert spark.table(f"{database}.kpi_cliente_bi").count() == 1
    assert waits == []


def test_incomplete_gold_write_is_not_published(spark, lake_root, database):
    publish.refresh_and_publish(spark, lake_root, database)
    write_files(Path(lake_root), {"gold/parquet/kpi_cliente/_BEGUN": ""})
    with pytest.raises(IncompleteWriteError, match="kpi_cliente"):
        publish.snapshot_gold(spark, database)


def test_publishing_another_lake_keeps_existing_registration_and_warns(
    spark, lake_root, tmp_path, database, caplog
):
    publish.refresh_and_publish(spark, lake_root, database)
    other_root = write_files(
        tmp_path / "other", dict.fromkeys(SMALL_DELIVERY, "header\n")
    )
    publish.refresh_and_publish(spark, other_root, database)

    assert_rows_equal(spark.table(f"{database}.ext_kpi_cliente"), SMALL_CUSTOMER_KPIS)
    assert caplog.text.count("stays registered") == 2
