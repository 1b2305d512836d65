"""Check that customer history shuffles events once rather than once per snapshot."""

from __future__ import annotations

import re
from datetime import date

from dunlake.models.history import customer_history
from dunlake.operators import spreading
from dunlake.sources.portfolio import open_portfolio
from tests.support import assert_rows_equal, final_plan, write_extracts

DAYS = [date(2025, 3, 31), date(2024, 12, 31)]


def test_all_snapshots_share_one_shuffle_by_customer(spark, awkward, spread_out):
    tables = open_portfolio(spark, awkward)
    plan = final_plan(
        customer_history(
            DAYS, tables.deuda, tables.pagos, tables.gestiones, tables.promesas
        )
    )
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(customer_id#\d+L, \d+\), REPARTITION_BY_NUM", plan
    )


def test_listed_customers_get_all_snapshots_regardless_of_event_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "TASK_ROWS", 50)
    clientes = [
        (customer_id, None, None, None, None, None) for customer_id in (1, 2, 3, 3)
    ]
    pagos = [
        (1, None, customer_id, 5.0, "2025-03-01") for customer_id in [1] * 40 + [2, 9]
    ]
    tables = open_portfolio(
        spark, write_extracts(tmp_path, clientes=clientes, pagos=pagos)
    )

    history_df = customer_history(
        DAYS, tables.deuda, tables.pagos, tables.gestiones, clientes=tables.clientes
    )

    after_payments = [
        (1, DAYS[0], 40, False),
        (2, DAYS[0], 1, False),
        (3, DAYS[0], 0, False),
    ]
    before_payments = [
        (1, DAYS[1], 0, True),
        (2, DAYS[1], 0, True),
        (3, DAYS[1], 0, False),
    ]
    assert_rows_equal(
        history_df.select(
            "customer_id", "snapshot", "payments_ever", "pays_in_horizon"
        ),
        after_payments + before_payments,
    )
