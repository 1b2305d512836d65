"""Boundary tests for reports, with hand-calculated expected results. The cutoff date is 31 December 2025."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from dunlake.commands import COMMANDS
from tests.support import assert_rows_equal, write_extracts


def days_before_cutoff(days: int) -> str:
    return str(date(2025, 12, 31) - timedelta(days=days))


def make_customers(*customer_ids):
    return [(customer_id, None, None, None, None, None) for customer_id in customer_ids]


def make_debt(
    debt_id, customer_id, amount, due_date=None, product_id=None, status=None
):
    return debt_id, customer_id, product_id, amount, due_date, status


def make_payment(payment_id, customer_id, amount, payment_date=None, debt_id=None):
    return payment_id, debt_id, customer_id, amount, payment_date


def make_contact(contact_id, customer_id, contact_date, channel=None):
    return contact_id, customer_id, None, channel, contact_date


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: COMMANDS[name](
        spark, write_extracts(tmp_path, **tables)
    )


def test_debt_balances_sum_duplicates_and_join_payments_on_debt_id_only(report):
    balances_df = report(
        "debt_balances",
        deuda=[
            make_debt(1, 8, 0.1, days_before_cutoff(0), 5, "b"),
            make_debt(1, 7, 0.2, days_before_cutoff(1), None, "a"),
            make_debt(2, 7, None),
        ],
        pagos=[make_payment(1, 9, 1.005, days_before_cutoff(0), 1)] * 2
        + [make_payment(2, 7, -1.0, None, 1), make_payment(3, 7, 9.0)],
        productos=[(5, None, "y"), (5, None, "x")],
    )
    overpaid_row = (
        1,
        7,
        5,
        "X",
        date(2025, 12, 30),
        "A",
        0.3,
        1.02,
        2,
        date(2025, 12, 31),
        -0.72,
    )
    assert_rows_equal(
        balances_df,
        [overpaid_row, (2, 7, None, None, None, None, 0.0, 0.0, 0, None, 0.0)],
    )


def test_aging_bucket_upper_bounds_are_inclusive(report):
    debt_rows = [
        make_debt(days, 1, 10.0, days_before_cutoff(days))
        for days in (0, 1, 30, 31, 60, 61, 90, 91, 180, 181, 500)
    ]
    payment_rows = [
        make_payment(1, 1, 10.0, days_before_cutoff(0), 500),
        make_payment(2, 1, 10.0, days_before_cutoff(-1), 181),
        make_payment(3, 1, 10.0, None, 0),
    ]
    expected_counts = {
        "not_due": 1,
        "1-30": 2,
        "31-60": 2,
        "61-90": 2,
        "91-180": 2,
        "181+": 1,
        "undated": 1,
    }
    assert_rows_equal(
        report(
            "debt_aging_by_category",
            deuda=[*debt_rows, make_debt(-1, 1, 10.0)],
            pagos=payment_rows,
        ),
        [
            (None, bucket, n, 1, 10.0 * n, n / 11)
            for bucket, n in expected_counts.items()
        ],
    )


def test_recovery_distinguishes_null_status_from_subtotal_and_counts_distinct_customers(
    report,
):
    debt_rows = [make_debt(1, 1, 8.0, status="a"), make_debt(2, 1, 0.0)]
    payment_rows = [make_payment(1, 1, 2.0, debt_id=1)]
    with_status = (1, 1, 8.0, 2.0, 0.25)
    null_status = (1, 1, 0.0, 0.0, None)
    totals = (2, 1, 8.0, 2.0, 0.25)
    expected = [("all", None, None, *totals), ("categoria", None, None, *totals)]
    for scope in ("both", "estado"):
        expected += [
            (scope, None, "A", *with_status),
            (scope, None, None, *null_status),
        ]
    assert_rows_equal(
        report("recovery_by_category_status", deuda=debt_rows, pagos=payment_rows),
        expected,
    )


def test_worklist_excludes_customers_contacted_less_than_30_days_before_cutoff(report):
    worklist_df = report(
        "collection_worklist",
        clientes=make_customers(1, 2, 3, 4, 5),
        deuda=[
            *(make_debt(n, n, 5.0, days_before_cutoff(1)) for n in (1, 2, 3, 9)),
            make_debt(4, 4, 6.0, days_before_cutoff(1)),
            make_debt(5, 5, 9.0, days_before_cutoff(0)),
        ],
        gestiones_cobranza=[
            make_contact(1, 1, "2025-12-01"),
            make_contact(2, 2, "2025-12-02"),
            make_contact(3, 3, "2026-01-01"),
        ],
        gestores=[
            (agent_id, None, None, None, active)
            for agent_id, active in [(7, True), (6, False), (8, True), (8, False)]
        ],
    )
    assert_rows_equal(
        worklist_df,
        [(4, 6.0, None, 1, 7), (1, 5.0, date(2025, 12, 1), 2, 8), (3, 5.0, None, 3, 7)],
    )


def test_equal_balances_fall_into_different_deciles(report):
    debt_rows = [
        make_debt(n, n, amount) for n, amount in enumerate([4.0, 2.0, 2.0, 0.0])
    ]
    assert_rows_equal(
        report(
            "balance_concentration_deciles",
            clientes=make_customers(0, 0, 1, 2, 3),
            deuda=debt_rows,
        ),
        [
            (1, 1, 4.0, 4.0, 4.0, 0.5, 0.5),
            (4, 1, 2.0, 2.0, 2.0, 0.25, 0.75),
            (7, 1, 2.0, 2.0, 2.0, 0.25, 1.0),
        ],
    )


def test_portfolio_summary_classifies_standing_at_cent_precision(report):
    customer_payments = [(0, 1.0), (1, 0.31), (2, 0.1), (2, 0.2), (3, 0.29)]
    summary_df = report(
        "portfolio_summary",
        clientes=make_customers(0, 1, 2, 2, 3, 4),
        deuda=[make_debt(n, n, 0.3) for n in range(1, 5)],
        pagos=[make_payment(n, *row) for n, row in enumerate(customer_payments)],
        gestiones_cobranza=[make_contact(1, 4, None)] * 2,
    )
    uncontacted_standings = [
        ("no_debt", -1.0),
        ("overpaid", -0.01),
        ("settled", 0.0),
        ("partly_paid", 0.01),
    ]
    assert_rows_equal(
        summary_df.select(
            "standing",
            "deuda_pendiente",
            "num_clientes",
            "never_contacted",
            "num_gestiones",
        ),
        [
            *((*row, 1, 1, 0) for row in uncontacted_standings),
            ("unpaid", 0.3, 1, 0, 2),
            ("all", -0.7, 5, 4, 2),
        ],
    )


def test_running_balance_orders_null_dates_first(report):
    debt_rows = [
        make_debt(1, 1, 10.0, days_before_cutoff(1)),
        make_debt(2, 1, None, days_before_cutoff(0)),
    ]
    assert_rows_equal(
        report(
            "customer_running_balance",
            deuda=debt_rows,
            pagos=[make_payment(1, 1, 3.0), make_payment(2, 1, 2.0, "30/12/2025")],
        ),
        [
            (1, None, 0.0, 3.0, -3.0),
            (1, date(2025, 12, 30), 10.0, 2.0, 5.0),
            (1, date(2025, 12, 31), 0.0, 0.0, 5.0),
        ],
    )


def test_running_collection_totals_include_dates_missing_from_calendar(report):
    calendar_days = [("2025-12-02", None), ("02/12/2025", False), ("2025-12-09", None)]
    amounts_by_date = {
        "2025-11-25": 1.0,
        "2025-11-26": 2.0,
        "2025-12-01": 4.0,
        "2025-12-02": 8.0,
        None: 16.0,
    }
    collections_df = report(
        "daily_collections_calendar",
        dim_calendario=[
            (day, None, None, None, is_business_day)
            for day, is_business_day in calendar_days
        ],
        pagos=[
            make_payment(1, 1, amount, day) for day, amount in amounts_by_date.items()
        ],
    )
    dec_2 = date(2025, 12, 2)
    dec_9 = date(2025, 12, 9)
    assert_rows_equal(
        collections_df,
        [(dec_2, False, 1, 1, 8.0, 12.0, 14.0), (dec_9, None, 0, 0, 0.0, 12.0, 0.0)],
    )


def test_double_payment_requires_distinct_ids_on_same_debt_and_date(report):
    payment_rows = [
        make_payment(1, 1, 5.0, days_before_cutoff(0)),
        make_payment(4, 1, 5.004, "31/12/2025"),
        *[make_payment(2, 1, 5.0, days_before_cutoff(0), 9)] * 2,
    ]
    payment_rows += [
        make_payment(3, 1, 5.0, days_before_cutoff(1)),
        make_payment(5, 1, 5.0),
        make_payment(6, 1, 5.0),
    ]
    assert_rows_equal(
        report("suspected_double_payments", pagos=payment_rows),
        [(1, None, date(2025, 12, 31), 5.0, 2, 1, 4, 5.0)],
    )


def test_payments_are_attributed_to_contact_within_30_days(report):
    contact_rows = [
        make_contact(1, 1, days_before_cutoff(31), "z"),
        make_contact(2, 1, days_before_cutoff(31), "a"),
        make_contact(2, 1, days_before_cutoff(31)),
        make_contact(3, 1, None),
    ]
    payment_rows = [
        make_payment(days, 1, 1.0, days_before_cutoff(days)) for days in (32, 31, 1, 0)
    ]
    attribution_df = report(
        "payment_contact_attribution",
        gestiones_cobranza=contact_rows,
        pagos=payment_rows,
    )
    assert_rows_equal(
        attribution_df.select(
            "payment_id", "gestion_id", "canal", "days_since_contact"
        ),
        [
            (32, None, None, None),
            (31, 2, "A", 0),
            (1, 2, "A", 30),
            (0, None, None, None),
        ],
    )


def test_channel_effectiveness_window_includes_day_7(report):
    contact_rows = [
        *(
            make_contact(days, 1, days_before_cutoff(days), " sms")
            for days in (10, 9, 2, 0)
        ),
        make_contact(1, 1, None, "sms"),
    ]
    payment_rows = [
        make_payment(1, 1, 5.0, days_before_cutoff(2)),
        make_payment(2, 1, 5.0, days_before_cutoff(1)),
        make_payment(3, 1, -5.0, days_before_cutoff(0)),
    ]
    effectiveness_df = report(
        "channel_effectiveness", gestiones_cobranza=contact_rows, pagos=payment_rows
    )
    assert_rows_equal(effectiveness_df, [("SMS", None, 4, 1, 2, 0.5, 3.5)])


def test_eighth_contact_within_7_days_is_a_breach(report):
    contact_rows = [
        make_contact(n, customer_id, days_before_cutoff(7))
        for n in range(7)
        for customer_id in (1, 2)
    ] * 2
    contact_rows += [
        make_contact(7, 1, days_before_cutoff(1)),
        make_contact(7, 2, days_before_cutoff(0)),
    ]
    assert_rows_equal(
        report("contact_frequency_breaches", gestiones_cobranza=contact_rows),
        [(1, date(2025, 12, 30), 1, 8)],
    )


def test_duplicate_id_audit_ignores_date_format_and_flags_conflicting_amounts(report):
    payment_rows = [
        make_payment(1, 1, 5.0, days_before_cutoff(0)),
        make_payment(1, 1, 5.0, "31/12/2025"),
        make_payment(2, 1, 5.0),
        make_payment(2, 1, 7.0),
    ]
    payment_rows += [make_payment(3, 1, 1.0), make_payment(3, None, 1.0)]
    assert_rows_equal(
        report("duplicate_id_audit", pagos=payment_rows, clientes=make_customers(1, 1)),
        [
            ("pagos", 1, 2, 1, False, 5.0),
            ("pagos", 2, 2, 2, True, 5.0),
            ("clientes", 1, 2, 1, False, None),
        ],
    )


def test_referential_integrity_accepts_either_customer_of_shared_debt(report):
    foreign_keys = [(1, 1), (2, 1), (3, 1), (1, 9), (1, 9), (1, None)]
    audit_df = report(
        "referential_integrity_audit",
        clientes=make_customers(1, 1, 2),
        deuda=[make_debt(1, 1, 1.0), make_debt(1, 2, 1.0)],
        pagos=[
            make_payment(1, customer_id, 1.0, debt_id=debt_id)
            for customer_id, debt_id in foreign_keys
        ],
    )
    assert_rows_equal(
        audit_df.filter("table_name = 'pagos'").drop("table_name"),
        [
            ("customer_id", "clientes", 6, 0, 1, 1, None),
            ("debt_id", "deuda", 6, 1, 2, 1, 1),
        ],
    )
