"""Tests that streaming output matches batch output across restarts and replayed micro-batches."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dunlake.crosscheck import load_statement, with_shared_views
from dunlake.sources import storage
from dunlake.sources.parquet import read_table
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.records import from_records
from dunlake.sources.versioned import VersionedStore
from dunlake.streaming import jobs
from dunlake.streaming.hot_keys import join_static
from dunlake.streaming.landing import LandingZone
from dunlake.streaming.matches import match_payments_to_promises
from dunlake.streaming.silver import start_deduplication
from dunlake.streaming.sinks import AVAILABLE_NOW, StreamOptions, append_to_table
from dunlake.tables import PAGOS, PROMESAS, TYPED_TABLES
from tests.samples import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    open_duckdb,
    final_plan,
    settings,
    write_files,
    write_parquet,
)

NUM_DELIVERIES = 3


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def landing(tmp_path) -> str:
    return f"{tmp_path}/landing"


@pytest.fixture
def target(tmp_path) -> str:
    return f"{tmp_path}/target"


def land_delivery(landing: str, delivery_index: int) -> None:
    for table in TYPED_TABLES:
        rows = make_edge_case_tables()[table.name][delivery_index::NUM_DELIVERIES]
        write_parquet(
            Path(landing, table.name, f"{delivery_index}.parquet"), table, rows
        )


def replay_deliveries(landing: str, start_query) -> None:
    """Write the edge-case tables to the landing zone one delivery at a time, running the query after each."""
    for delivery_index in range(NUM_DELIVERIES):
        land_delivery(landing, delivery_index)
        start_query().awaitTermination()


def test_csv_files_are_ingested_to_silver_exactly_once(spark, landing, target):
    # Synthetic malformed CSV lines.
    files = {
        "a.csv": '1,2,3,"9,50",31/01/2024\n\n4.0,2,3',
        "late/b.csv": "1,2,3\n1,2,3,5,x,surplus",
    }
    for name, lines in files.items():
        write_files(Path(landing, "pagos"), {name: f"header\n{lines}\n"})
        jobs.stream_to_silver(spark, "pagos", landing, target).awaitTermination()
    jobs.stream_to_silver(spark, "pagos", landing, target).awaitTermination()

    expected = [
        (1, 2, 3, None, date(2024, 1, 31)),
        (1, 2, 3, None, None),
        (1, 2, 3, 5.0, None),
    ]
    assert_rows_equal(read_table(spark, target), expected)


def test_deduplicates_across_restarts(spark, awkward, landing, target):
    replay_deliveries(
        landing,
        lambda: jobs.stream_distinct_rows(spark, "pagos", landing, target, "parquet"),
    )
    assert_matches_sql(
        jobs.streamed_table(spark, target),
        open_duckdb(awkward),
        "SELECT DISTINCT * FROM pagos",
    )


def test_stream_processes_backlog_in_batches_without_changing_session_config(
    spark, landing, target
):
    for file_index, amount in enumerate([0.0, -0.0, 1.0]):
        write_parquet(
            Path(landing, "pagos", f"{file_index}.parquet"),
            PAGOS,
            [(1, None, 1, amount, None)] * 2,
        )
    conf_before = spark.conf.getAll

    raw_df = LandingZone(spark, landing, "parquet", max_files_per_batch=1).raw(PAGOS)
    query = start_deduplication(
        raw_df, target, StreamOptions(timedelta(milliseconds=50), state_partitions=1)
    )
    query.processAllAvailable()
    query.stop()

    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 2, 2]
    assert_rows_equal(
        jobs.streamed_table(spark, target),
        [(1, None, 1, 0.0, None), (1, None, 1, 1.0, None)],
    )
    assert spark.conf.getAll == conf_before


def test_customer_balances(spark, awkward, landing, target):
    replay_deliveries(
        landing,
        lambda: jobs.stream_customer_balances(spark, landing, target, "parquet"),
    )

    expected_sql = """
        SELECT customer_id, coalesce(sum(debit), 0)::DOUBLE AS total_deuda,
               coalesce(sum(credit), 0)::DOUBLE AS total_pagado,
               total_deuda - total_pagado AS deuda_pendiente,
               total_pagado / nullif(total_deuda, 0) AS tasa_recuperacion,
               max(fecha_pago) AS max_fecha_pago
        FROM (SELECT customer_id, exact AS debit FROM debt_rows
              UNION ALL BY NAME SELECT customer_id, exact AS credit, fecha_pago FROM payment_rows)
        GROUP BY customer_id"""
    balances_df = jobs.streamed_table(spark, target)
    assert_matches_sql(
        balances_df, open_duckdb(awkward), with_shared_views(expected_sql)
    )


def test_contact_activity(spark, awkward, landing, target):
    replay_deliveries(
        landing, lambda: jobs.stream_contact_activity(spark, landing, target, "parquet")
    )

    expected_sql = """SELECT fecha_gestion, canal, count(*) AS num_gestiones, count(DISTINCT customer_id) AS num_clientes
                  FROM silver_gestiones GROUP BY ALL"""
    activity_df = jobs.streamed_table(spark, target)
    assert_matches_sql(
        activity_df, open_duckdb(awkward), with_shared_views(expected_sql)
    )


def test_promise_matches(spark, awkward, landing, target):
    replay_deliveries(
        landing, lambda: jobs.stream_promise_matches(spark, landing, target, "parquet")
    )

    expected_sql = """SELECT promesa_id, payment_id, customer_id, fecha_promesa, fecha_pago, monto_prometido, monto_pago
                  FROM silver_promesas JOIN payment_rows USING (customer_id, debt_id)
                  WHERE exact > 0 AND fecha_pago BETWEEN fecha_promesa AND fecha_promesa + 14"""
    assert_matches_sql(
        read_table(spark, target), open_duckdb(awkward), with_shared_views(expected_sql)
    )
    assert read_table(spark, target).count() > 0


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_category_debt_recovers_from_mid_batch_failure(
    spark, awkward, landing, target, committed
):
    def run_stream():
        jobs.stream_category_debt(
            spark, landing, awkward, target, "parquet"
        ).awaitTermination()

    def failing_commit(store, batch_id, original_commit=VersionedStore.commit):
        if committed:
            original_commit(store, batch_id)
        raise OSError("storage went away")

    land_delivery(landing, 0)
    run_stream()
    land_delivery(landing, 1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(VersionedStore, "commit", failing_commit)
        run_stream()
    land_delivery(landing, 2)
    run_stream()

    result_df = jobs.streamed_table(spark, target)
    assert_matches_sql(
        result_df, open_duckdb(awkward), load_statement("kpis/kpi_deuda_categoria")
    )


def test_stream_static_join_above_broadcast_threshold_matches_batch_join(
    spark, awkward, landing, target, spread_out
):
    tables = open_portfolio(spark, awkward)

    def start_query():
        joined_df = join_static(
            LandingZone(spark, landing, "parquet").deuda,
            tables.productos,
            "product_id",
            broadcast_rows=1,
        )
        return append_to_table(joined_df, target, AVAILABLE_NOW)

    replay_deliveries(landing, start_query)
    assert_rows_equal(
        read_table(spark, target),
        tables.deuda.join(tables.productos, "product_id", "left"),
    )


@pytest.mark.parametrize("ids", [range(3000), [1] * 3000], ids=["distinct", "copies"])
def test_promise_matching_spreads_skewed_key_across_partitions_without_python_udfs(
    spark, spread_out, ids
):
    day = date(2025, 1, 1)
    promises_df = from_records(
        spark, [(1, 1, 1, 5.0, day)], PROMESAS.silver_schema.toDDL()
    )
    payments_df = from_records(
        spark,
        [(payment_id, 1, 1, 5.0, day) for payment_id in ids],
        PAGOS.silver_schema.toDDL(),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        matches_df = match_payments_to_promises(promises_df, payments_df)
        rows_per_partition = Counter(
            matches_df.selectExpr("spark_partition_id()").collect()
        )
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 1000
    )
    assert "Arrow" not in final_plan(matches_df)


def test_promise_match_state_stores_each_input_row_once(spark, landing, target):
    write_parquet(
        Path(landing, PROMESAS.name, "0.parquet"),
        PROMESAS,
        [(1, 1, 1, 5.0, "2025-01-01")],
    )
    write_parquet(
        Path(landing, PAGOS.name, "0.parquet"), PAGOS, [(2, 1, 1, 5.0, "2025-01-15")]
    )
    query = jobs.stream_promise_matches(spark, landing, target, "parquet")
    query.awaitTermination()

    assert not any(progress.stateOperators for progress in query.recentProgress)
    state_df = spark.read.parquet(f"{target}/_state/arrivals/*")
    assert_rows_equal(
        state_df.select("promesa_id", "payment_id"), [(1, None), (None, 2)]
    )


@pytest.mark.parametrize(
    "step", [(VersionedStore, "commit"), (storage, "move")], ids=["commit", "move"]
)
def test_promise_matches_recover_from_mid_batch_failure(spark, landing, target, step):
    def run_stream():
        jobs.stream_promise_matches(
            spark, landing, target, "parquet"
        ).awaitTermination()

    def land_promise_and_payment(record_id):
        write_parquet(
            Path(landing, PROMESAS.name, f"{record_id}.parquet"),
            PROMESAS,
            [(record_id, 1, 1, 5.0, "2025-01-01")],
        )
        write_parquet(
            Path(landing, PAGOS.name, f"{record_id}.parquet"),
            PAGOS,
            [(record_id, 1, 1, 5.0, "2025-01-15")],
        )

    def raise_storage_error(*_):
        raise OSError("storage went away")

    land_promise_and_payment(0)
    run_stream()
    land_promise_and_payment(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(*step, raise_storage_error)
        run_stream()
    assert_rows_equal(
        read_table(spark, target).select("promesa_id", "payment_id"), [(0, 0)]
    )
    run_stream()
    assert_rows_equal(
        read_table(spark, target).select("promesa_id", "payment_id"),
        [(0, 0), (0, 1), (1, 0), (1, 1)],
    )


def test_promise_matches_reject_target_with_file_sink_metadata_log(
    spark, landing, target
):
    land_delivery(landing, 0)
    Path(target, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="new target"):
        jobs.stream_promise_matches(spark, landing, target, "parquet")
