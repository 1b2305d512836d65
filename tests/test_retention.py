from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dunlake.lake import Lake
from dunlake.plans import publish, retention
from dunlake.plans.retention import erase_expired_customers
from dunlake.sources.records import from_records
from tests.support import assert_rows_equal, write_files

RETENTION_DATE = date(2025, 1, 1)

# Synthetic customers. 1 (paid in full) and 2 (no debt) are expired.
# 3 (owes one cent) and 4 to 8 (one recent row each) are retained.
EXPIRED_CUSTOMER_IDS = (1, 2)
CUSTOMERS_CSV = "".join(
    f"{customer_id},dni{customer_id},name{customer_id},phone{customer_id},street{customer_id},{2025 if customer_id == 8 else 2020}-01-01\n"
    for customer_id in (1, *range(1, 9))
)
DELIVERY = {
    "bronze/clientes.csv": f"header\n{CUSTOMERS_CSV}",
    "bronze/deuda.csv": "header\n1,1,1,0.1,2024-12-31\n2,1,1,0.2,\n3,3,1,5.01,2020-01-01\n4,4,1,0,2099-12-31\n",
    "bronze/pagos.csv": "header\n1,1,1,0.15,\n1,1,1,0.15,\n2,3,3,5,2020-01-01\n3,,5,1,2025-01-01\n",
    "bronze/gestiones_cobranza.csv": "header\n1,6,x,sms,2025-01-01\n,2,x,sms,2025-06-01\n",
    "bronze/promesas_pago.csv": "header\n1,7,,1,01/01/2025\n",
    "bronze/productos.csv": "header\n",
}


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def lake(spark, tmp_path, database) -> Lake:
    root = write_files(tmp_path / "lake", DELIVERY)
    publish.refresh_and_publish(spark, root, database)
    return Lake(root)


def get_file_mtimes(lake):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    }


def assert_pii_erased(lake, customer_ids):
    rows = (
        row
        for path in Path(lake.root).rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    values = {value for row in rows for value in row.values()}
    assert values.isdisjoint(
        f"{prefix}{customer_id}"
        for prefix in ("dni", "name", "phone", "street")
        for customer_id in customer_ids
    )
    assert {"dni3", "name3", "phone3", "street3"} <= values


def expected_after_erasure(df):
    nulled_pii = dict.fromkeys(set(retention.PII_COLUMNS) & set(df.columns))
    return [
        (
            (row.asDict() | nulled_pii).values()
            if row.customer_id in EXPIRED_CUSTOMER_IDS
            else row
        )
        for row in df.collect()
    ]


def test_erases_only_expired_pii_in_every_layer(spark, lake, database):
    publish.snapshot_gold(spark, database)
    bronze_schema = "`Customer ID` long, DNI long, ` Nombre` string, telefono string, direccion string, fecha_registro string"
    bronze_rows = [
        (2, 7, "name2", None, "street2", "2020"),
        (None, 8, "nobody", None, None, None),
    ]
    from_records(spark, bronze_rows, bronze_schema).write.parquet(
        lake.bronze("clientes")
    )
    from_records(spark, [(2, "x")], "id long, who string").write.parquet(
        lake.generic_silver("clientes")
    )
    failed_snapshot_path = write_files(
        Path(lake.snapshots(database), "kpi_cliente_bi.snapshots/00000003"),
        {"_BEGUN": ""},
    )
    expected_silver = expected_after_erasure(
        spark.read.parquet(lake.silver("clientes"))
    )
    expected_gold = expected_after_erasure(spark.table(f"{database}.kpi_cliente_bi"))

    manifest = erase_expired_customers(spark, lake.root, RETENTION_DATE).collect()

    assert [row.rows_erased for row in manifest if row.outcome == "erased"] == [
        1,
        3,
        3,
        3,
        3,
    ]
    assert {row.path: row.outcome for row in manifest if row.outcome != "erased"} == {
        lake.generic_silver("clientes"): "left: unknown headers",
        failed_snapshot_path: "left: failed write",
        lake.bronze_csv("clientes"): "left: delivered CSV",
    }
    assert_rows_equal(
        spark.read.parquet(lake.bronze("clientes")),
        [(2, None, None, None, None, "2020"), bronze_rows[1]],
    )
    assert_rows_equal(spark.read.parquet(lake.silver("clientes")), expected_silver)
    assert_rows_equal(spark.table(f"{database}.ext_kpi_cliente"), expected_gold)
    assert_rows_equal(spark.table(f"{database}.kpi_cliente_bi"), expected_gold)
    assert_rows_equal(
        spark.read.parquet(lake.expired_customers), zip(EXPIRED_CUSTOMER_IDS)
    )
    assert_pii_erased(lake, EXPIRED_CUSTOMER_IDS)
    assert not any(Path(lake.erasure_copies).iterdir())

    mtimes_before = get_file_mtimes(lake)
    erase_expired_customers(spark, lake.root, RETENTION_DATE)
    assert get_file_mtimes(lake) == mtimes_before


def test_erasure_recovers_from_failed_overwrite_without_data_loss(
    spark, lake, monkeypatch
):
    path = lake.silver("clientes")
    original_overwrite = retention.overwrite_table
    expected = expected_after_erasure(spark.read.parquet(path))

    def failing_overwrite(df, target):
        return original_overwrite(
            df.filter(
                f"assert_true({target != path} OR customer_id < 5, 'disk full') IS NULL"
            ),
            target,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(retention, "overwrite_table", failing_overwrite)
        erase_expired_customers(spark, lake.root, RETENTION_DATE)
    assert not list(Path(path).glob("*.parquet"))

    erase_expired_customers(spark, lake.root, RETENTION_DATE)
    assert_rows_equal(spark.read.parquet(path), expected)
    assert_pii_erased(lake, EXPIRED_CUSTOMER_IDS)

    erase_expired_customers(spark, lake.root, date(2025, 1, 2))
    assert_rows_equal(
        spark.read.parquet(lake.expired_customers), zip([1, 2, 5, 6, 7, 8])
    )
    assert_pii_erased(lake, [1, 2, 5, 6, 7, 8])
