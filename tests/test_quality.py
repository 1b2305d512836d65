"""Test what the data quality jobs log and write, in addition to the rows they return."""

from __future__ import annotations

from collections import Counter

from dunlake.lake import Lake
from dunlake.operators import spreading
from dunlake.plans.gold import kpi_cliente, kpi_deuda_categoria
from dunlake.quality.keys import audit_null_keys, count_null_keys, duplicate_id_audit
from dunlake.quality.quarantine import (
    quarantine_malformed_csv_lines,
    quarantine_rejected_rows,
)
from dunlake.quality.reconciliation import gold_debt_reconciliation
from dunlake.sources.parquet import read_table
from dunlake.sources.portfolio import open_portfolio
from dunlake.tables import PRODUCTOS, TYPED_TABLES
from tests.samples import make_edge_case_tables
from tests.support import assert_rows_equal, write_extracts, write_files


def test_null_keys_log_warnings(spark, lake_root, caplog):
    assert audit_null_keys(spark, lake_root).filter("warned").count() == 6
    assert caplog.text.count("rows with a null") == 6
    assert "pagos has 1 rows with a null customer_id" in caplog.messages


def test_missing_and_duplicate_key_columns_are_ignored(spark, lake_root):
    productos = open_portfolio(spark, lake_root).raw(PRODUCTOS)
    audit = count_null_keys(
        productos, "productos", ["product_id", "customer_id", "product_id"]
    )
    assert_rows_equal(audit, [("productos", "product_id", 6, 3, 1, True)])
    assert count_null_keys(productos, "productos", ["customer_id"]).count() == 0


def test_rejected_rows_are_quarantined_intact_and_overwritten_on_rerun(
    spark, lake_root
):
    for _ in range(2):
        assert quarantine_rejected_rows(spark, lake_root, lake_root).count() == 6
    quarantined_df = read_table(spark, Lake(lake_root).quarantine("deuda"))
    assert_rows_equal(
        quarantined_df, [(None, 1, 1, 999.0, "2024-05-01", "vigente", "debt_id")]
    )


def test_reaches_silver_flag_is_consistent_with_csv_reader(spark, awkward, tmp_path):
    quarantine_malformed_csv_lines(spark, awkward, str(tmp_path))
    malformed = read_table(
        spark, Lake(str(tmp_path)).quarantine("malformed_lines")
    ).collect()

    files = {
        path: f"{header}\n"
        for path, header in make_edge_case_tables()["archivos_csv"]
        if path.startswith("bronze/")
    }
    for line in malformed:
        files[line.ruta] += f"{line.linea}\n"
    tables = open_portfolio(spark, write_files(tmp_path, files))
    for table in TYPED_TABLES:
        expected = sum(
            line.reaches_silver
            for line in malformed
            if line.ruta == f"bronze/{table.name}.csv"
        )
        assert 0 < expected == tables.silver(table).count()


def test_reconciliation_matches_gold_totals(spark, lake_root):
    items = dict(gold_debt_reconciliation(spark, lake_root).collect())
    assert items == {
        "raw": 1599.0,
        "rejected": 999.0,
        "silver": 600.0,
        "unknown_customer": 70.0,
        "repeated_customer": 0.0,
        "repeated_product": 200.0,
        "kpi_cliente": kpi_cliente(spark, lake_root)
        .groupBy()
        .sum("total_deuda")
        .first()[0],
        "kpi_deuda_categoria": kpi_deuda_categoria(spark, lake_root)
        .groupBy()
        .sum("total_deuda_categoria")
        .first()[0],
    }


def test_duplicate_id_audit_uses_bounded_single_table_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "TASK_ROWS", 100)
    duplicate_ids = [*range(200)] * 2
    pagos = [(n, 1, 1, 2.0, None) for n in duplicate_ids] + [
        (-1, n % 3, 1, 1.0, None) for n in range(300)
    ]
    source = write_extracts(
        tmp_path, pagos=pagos, productos=[(n, None, None) for n in duplicate_ids]
    )

    audit_rows = (
        duplicate_id_audit(spark, source)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )

    excess_amounts = {"pagos": 2.0, "productos": None}
    exact_duplicates = [
        (name, n, 2, 1, False, excess_amounts[name])
        for name in excess_amounts
        for n in range(200)
    ]
    assert_rows_equal(
        [row[:-1] for row in audit_rows],
        [("pagos", -1, 300, 3, True, 299.0), *exact_duplicates],
    )
    rows_per_task = Counter(row.task for row in audit_rows)
    assert max(rows_per_task.values()) < 100
    assert len({(row.task, row.table_name) for row in audit_rows}) == len(rows_per_task)
