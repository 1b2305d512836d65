from __future__ import annotations

import random
from datetime import date

import pytest

from dunlake.kpis.customer import customer_kpis
from dunlake.plans.incremental import (
    Delivery,
    merge_delivery,
    merge_extracts,
    read_merged_kpis,
)
from dunlake.plans.master import read_customer_master, upsert_customers
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.records import from_records
from dunlake.sources.versioned import KeySelection, StoredTable, VersionedStore
from dunlake.tables import CLIENTES
from tests.samples import SMALL_CUSTOMER_KPIS, make_edge_case_tables
from tests.support import assert_rows_equal, final_plan, write_extracts

KEYED = StoredTable("keyed", keys=("key",))
APPENDED = StoredTable("appended")


def get_input_folders(df) -> list[str]:
    return sorted({path.split("/")[-2] for path in df.inputFiles()})


def test_store_matches_reference_dict_across_compactions(spark, tmp_path):
    rng, expected, history = random.Random(3), {}, []
    for batch in range(7):
        changes = {
            key: batch for key in rng.sample([None, *range(8)], rng.randrange(5))
        }
        store = VersionedStore(spark, str(tmp_path), compact_every=4)
        for table in (KEYED, APPENDED):
            store.upsert(
                table, from_records(spark, changes.items(), "key long, value long")
            )
        store.commit(f"2025/01-{batch}")
        expected |= changes
        history += changes.items()
        assert_rows_equal(store.read(KEYED), expected.items())

    reopened_store = VersionedStore(spark, str(tmp_path), compact_every=4)
    assert_rows_equal(reopened_store.read(APPENDED), history)
    assert "2025/01-6" in reopened_store
    assert "2025/01-7" not in reopened_store
    assert get_input_folders(reopened_store.read(KEYED)) == [
        "00000000-00000003",
        *(f"0000000{n}-0000000{n}" for n in (4, 5, 6)),
    ]


def test_appended_batches_use_tiered_compaction(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path), compact_every=2)
    folder_counts = []
    for batch in range(9):
        store.upsert(APPENDED, spark.range(batch, batch + 1, numPartitions=1))
        store.commit(str(batch))
        folder_counts.append(len(get_input_folders(store.read(APPENDED))))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1, 2]
    assert_rows_equal(store.read(APPENDED), spark.range(9))


def test_new_payment_rewrites_only_affected_customer(spark, tmp_path, lake_root):
    store_path = f"{tmp_path}/store"
    merge_extracts(spark, lake_root, store_path, "history")
    merged_df = merge_extracts(
        spark,
        write_extracts(tmp_path / "new", pagos=[(9, None, 4, 7.0, None)]),
        store_path,
        "new",
    )

    assert_rows_equal(
        merged_df.filter("customer_id <> 4"),
        [row for row in SMALL_CUSTOMER_KPIS if row[0] != 4],
    )
    assert_rows_equal(
        merged_df.filter("customer_id = 4").select("total_pagado"), [(7.0,)] * 2
    )
    for table in ("increments", "rollups", "kpi_cliente"):
        assert_rows_equal(
            spark.read.parquet(f"{store_path}/{table}/00000001-00000001")
            .select("customer_id")
            .distinct(),
            [(4,)],
        )


def test_key_selection_is_pushed_down_without_shuffling_stored_rows(
    spark, tmp_path, spread_out
):
    store = VersionedStore(spark, str(tmp_path))
    table = StoredTable("bucketed", ("id",), "id")
    store.upsert(table, spark.range(1000))
    store.commit("all")
    selected_df = store.read(table, KeySelection(spark.range(7, 8)))
    plan_above_scan, _, scan = final_plan(selected_df).partition("FileScan")
    assert "Exchange" not in plan_above_scan
    assert "EqualTo(_bucket," in scan
    assert_rows_equal(selected_df, [(7,)])


def test_uncommitted_writes_are_invisible_and_overwritten(spark, tmp_path):
    def stage_write(value):
        store = VersionedStore(spark, str(tmp_path))
        store.upsert(APPENDED, from_records(spark, [(value,)], "value string"))
        return store

    with pytest.raises(FileNotFoundError):
        stage_write("lost").read(APPENDED)
    stage_write("first").commit("a")
    assert_rows_equal(stage_write("lost").read(APPENDED), [("first",)])
    with pytest.raises(ValueError, match="already"):
        stage_write("lost").commit("a")
    stage_write("second").commit("b")
    assert_rows_equal(
        VersionedStore(spark, str(tmp_path)).read(APPENDED), [("first",), ("second",)]
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 2), (2, 0, 2, 1)])
def test_incremental_merge_matches_full_rebuild(spark, tmp_path, awkward, order):
    for batch in order:
        rows_by_table = {
            name: rows[batch::3] for name, rows in make_edge_case_tables().items()
        }
        merged_df = merge_extracts(
            spark,
            write_extracts(tmp_path / str(batch), **rows_by_table),
            f"{tmp_path}/store",
            str(batch),
        )

    tables = open_portfolio(spark, awkward)
    rebuilt_df = customer_kpis(
        tables.clientes, tables.deuda, tables.pagos, tables.gestiones
    )
    assert merged_df.dtypes == rebuilt_df.dtypes
    assert_rows_equal(merged_df, rebuilt_df)


def test_late_arriving_customers_get_earlier_facts_and_failed_merge_has_no_effect(
    spark, tmp_path, lake_root
):
    tables = open_portfolio(spark, lake_root)
    store_path = f"{tmp_path}/store"
    fact_dfs = tables.deuda, tables.pagos, tables.gestiones
    assert merge_delivery(
        spark, store_path, Delivery("facts", tables.clientes.limit(0), *fact_dfs)
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedStore, "commit", lambda *_: 1 / 0)
        merge_delivery(
            spark, store_path, Delivery("stopped", tables.clientes, *fact_dfs)
        )
    assert read_merged_kpis(spark, store_path).count() == 0

    assert merge_delivery(
        spark,
        store_path,
        Delivery("customers", tables.clientes, *[df.limit(0) for df in fact_dfs]),
    )
    assert not merge_delivery(
        spark, store_path, Delivery("facts", tables.clientes, *fact_dfs)
    )
    assert_rows_equal(read_merged_kpis(spark, store_path), SMALL_CUSTOMER_KPIS)


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_upsert_keeps_entire_latest_record_regardless_of_order(spark, tmp_path, order):
    # Synthetic customer records.
    old_date = date(2024, 1, 1)
    new_date = date(2025, 1, 1)
    latest_records = [
        (1, None, "Ana", None, None, new_date),
        (2, "2", "Eva", "9", "B", old_date),
        (3, "", None, None, None, None),
    ]
    superseded_records = [
        (1, "1", "Ana", "9", "A", old_date),
        (2, "9", "Eva", "9", "Z", None),
        (2, "2", "Eva", "9", None, old_date),
    ]
    deliveries = {
        "a": [
            *superseded_records[:2],
            latest_records[2],
            (3, None, "Zoe", None, None, None),
        ],
        "b": [*latest_records[:2] * 2, superseded_records[2]],
    }

    for attempt, name in enumerate(order):
        customers_df = from_records(
            spark, deliveries[name], CLIENTES.silver_schema.toDDL()
        )
        assert upsert_customers(spark, str(tmp_path), f"{name}{attempt}", customers_df)
        assert not upsert_customers(
            spark, str(tmp_path), f"{name}{attempt}", customers_df
        )
    assert_rows_equal(read_customer_master(spark, str(tmp_path)), latest_records)
