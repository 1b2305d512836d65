"""Report tests on small inputs with hand-calculated expected results. Days are offsets from 1 January 2025."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from dunlake.identity.clusters import cluster_customers
from dunlake.models.promises import build_promise_history
from dunlake.quality.status import find_inconsistent_statuses
from dunlake.reports.contacts.cadence import group_into_episodes
from dunlake.reports.contacts.compliance import find_contacts_while_paid_up
from dunlake.reports.contacts.impact import compute_monthly_funnel
from dunlake.reports.customers.overview import changes_since
from dunlake.reports.debts.delinquency import compute_roll_rates, forecast_settlement
from dunlake.reports.debts.recovery import (
    compute_survival_curves,
    compute_vintage_curves,
)
from dunlake.reports.payments.allocation import allocate_oldest_first
from dunlake.reports.payments.promises import evaluate_promises
from dunlake.reports.payments.reversals import match_reversals
from dunlake.sources.records import from_records
from dunlake.streaming.matches import match_payments_to_promises
from dunlake.tables import CLIENTES, DEUDA, GESTIONES, PAGOS, PRODUCTOS, PROMESAS
from tests.support import assert_rows_equal, write_extracts

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)


def date_from_offset(offset: int | None) -> date | None:
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


@pytest.fixture
def silver(spark):
    return lambda table, *rows: from_records(spark, rows, table.silver_schema.toDDL())


@pytest.fixture
def debts(silver):
    """Return a factory that builds customer 1's debts from (debt_id, amount, due day offset) tuples."""
    return lambda *rows: silver(
        DEUDA,
        *[
            (debt_id, 1, None, amount, date_from_offset(due_offset), None)
            for debt_id, amount, due_offset in rows
        ],
    )


@pytest.fixture
def payments(silver):
    """Return a factory that builds customer 1's payments from (debt_id, amount, day offset) tuples. IDs start at 1."""
    return lambda *rows: silver(
        PAGOS,
        *[
            (n, debt_id, 1, amount, date_from_offset(offset))
            for n, (debt_id, amount, offset) in enumerate(rows, 1)
        ],
    )


@pytest.fixture
def contacts(silver):
    """Return a factory that builds customer 1's contacts from day offsets. Each contact's outcome is its ID."""
    return lambda *offsets: silver(
        GESTIONES,
        *[
            (n, 1, str(n), "SMS", date_from_offset(offset))
            for n, offset in enumerate(offsets, 1)
        ],
    )


def test_payments_are_allocated_to_oldest_debt_first(debts, payments, spread_out):
    debts_df = debts((10, 0.3, 5), (11, 100.0, None), (12, 50.0, 9), (13, -5.0, 0))
    payments_df = payments(
        (11, 0.1, 1),
        (11, 0.2, 2),
        (None, 120.0, 3),
        (None, 45.0, None),
        (None, -9.0, 4),
    )
    assert_rows_equal(
        allocate_oldest_first(debts_df, payments_df).drop("customer_id"),
        [
            (1, 10, 0.1),
            (2, 10, 0.2),
            (3, 12, 50.0),
            (3, 11, 70.0),
            (4, 11, 30.0),
            (4, None, 15.0),
        ],
    )


def test_promise_payment_window_includes_day_14(silver, payments):
    promise_rows = [
        (10, 30.0, 0),
        (10, 31.0, 0),
        (None, 35.0, 0),
        (10, 5.0, 16),
        (10, 5.0, 17),
    ]
    promise_rows += [(10, 0.0, 0), (10, 1.0, None)]
    promises_df = silver(
        PROMESAS,
        *[
            (n, 1, debt_id, amount, date_from_offset(offset))
            for n, (debt_id, amount, offset) in enumerate(promise_rows)
        ],
    )
    payments_df = payments((10, 40.0, 0), (10, -10.0, 14), (10, 99.0, 15), (11, 5.0, 7))

    results = (
        evaluate_promises(promises_df, payments_df, cutoff=date_from_offset(30))
        .orderBy("promesa_id")
        .collect()
    )

    assert [row.paid_in_window for row in results] == [
        30.0,
        30.0,
        35.0,
        0.0,
        0.0,
        30.0,
        None,
    ]
    assert [row.outcome for row in results] == [
        "kept",
        "partial",
        "kept",
        "broken",
        "open",
        "invalid",
        "invalid",
    ]


def test_duplicates_on_both_join_sides_multiply_promise_matches(silver):
    promises_df = silver(
        PROMESAS,
        *[(1, 1, 10, 5.0, date_from_offset(3))] * 2,
        (2, 1, None, 5.0, date_from_offset(3)),
    )
    payment_rows = [
        (offset, 10, 1, 5.0, date_from_offset(offset))
        for offset in (2, 3, 17, 17, 17, 18)
    ]
    payment_rows += [
        (90, None, 1, 5.0, date_from_offset(4)),
        (91, 10, 2, 5.0, date_from_offset(4)),
        (92, 10, 1, 0.004, date_from_offset(4)),
    ]
    matches_df = match_payments_to_promises(
        promises_df.coalesce(1), silver(PAGOS, *payment_rows).coalesce(1)
    )
    assert_rows_equal(
        matches_df.select("promesa_id", "payment_id"), [(1, 3)] * 2 + [(1, 17)] * 6
    )


def test_promise_history_includes_only_events_before_promise_date(
    spark, payments, contacts
):
    promise_rows = [(1, date_from_offset(offset), True) for offset in (16, 30, 31)]
    promises_df = from_records(
        spark, promise_rows, "customer_id long, fecha_promesa date, kept boolean"
    )
    history_df = build_promise_history(
        promises_df, payments((None, 1.0, 16), (None, 1.0, 30)), contacts(5, 31)
    )
    assert_rows_equal(
        history_df.select(
            "fecha_promesa",
            "past_payments",
            "days_since_payment",
            "past_kept_promises",
            "past_contacts",
        ),
        [
            (date_from_offset(16), 0, None, 0, 0),
            (date_from_offset(30), 1, 14, 0, 0),
            (date_from_offset(31), 2, 1, 1, 1),
        ],
    )


def test_reversal_matches_latest_equal_payment_within_lookback(payments):
    original_rows = [
        (10, 5.0, 0),
        (10, 5.0, 2),
        (10, 5.0, 2),
        (10, 6.0, 3),
        (None, 5.0, 4),
    ]
    payments_df = payments(
        *original_rows,
        (10, -5.0, 32),
        (10, -5.0, 33),
        (None, -5.0, 4),
        (11, -5.0, 4),
        (10, -5.0, None),
    )
    assert_rows_equal(
        match_reversals(payments_df, lookback_days=30).select(
            "payment_id", "original_payment_id", "days_to_reversal"
        ),
        [(6, 3, 30), (7, None, None), (8, 5, 0), (9, None, None), (10, None, None)],
    )


def test_match_reversals_flags_second_reversal_and_ignores_duplicates(payments):
    payments_df = payments((10, 5.0, 0), (10, -5.0, 2), (10, -5.0, 1), (10, -6.0, 1))
    outcomes_df = match_reversals(
        payments_df.union(payments_df), lookback_days=30
    ).select("payment_id", "outcome")
    assert_rows_equal(
        outcomes_df, [(3, "matched"), (2, "already_reversed"), (4, "unmatched")]
    )


def test_status_check_ignores_duplicates_and_flags_unknown_statuses(silver, payments):
    statuses = [
        "CANCELADA",
        "EN MORA",
        "CANCELADA",
        "REFINANCIADA",
        "REFINANCIADA",
        "CEDIDA",
        None,
    ]
    debts_df = silver(
        DEUDA,
        *[
            (debt_id, 1, None, 100.0, date_from_offset(0), status)
            for debt_id, status in enumerate(statuses)
        ],
    )
    payments_df = payments((0, 100.0, 1), (1, 50.0, 1), (2, 50.0, 1), (3, 100.0, 1))
    inputs_with_duplicates = debts_df.union(
        debts_df.filter("debt_id = 0")
    ), payments_df.union(payments_df.filter("monto_pago = 50"))
    assert_rows_equal(
        find_inconsistent_statuses(*inputs_with_duplicates, JANUARY).select(
            "debt_id", "finding"
        ),
        [
            (2, "paid_off_with_balance"),
            (3, "open_without_balance"),
            (5, "unknown_status"),
            (6, "unknown_status"),
        ],
    )


def test_paid_up_contact_check_ignores_duplicates(contacts, debts, payments):
    contacts_df = contacts(9)
    debts_df = debts((10, 10.0, 0))
    half_payment_df = payments((10, 5.0, 1))
    full_payment_df = payments((10, 10.0, 1))
    assert_rows_equal(
        find_contacts_while_paid_up(
            contacts_df, debts_df, half_payment_df.union(half_payment_df), 15
        ),
        [],
    )
    assert_rows_equal(
        find_contacts_while_paid_up(
            contacts_df.union(contacts_df),
            debts_df.union(debts_df),
            full_payment_df,
            15,
        ),
        [(1, date_from_offset(9), 1, 0.0)],
    )


def test_new_episode_starts_when_max_gap_is_exceeded(contacts):
    assert_rows_equal(
        group_into_episodes(contacts(0, 14, 14, 29, None), max_gap_days=14),
        [
            (1, 1, date_from_offset(0), date_from_offset(14), 3, 1, "3"),
            (1, 2, date_from_offset(29), date_from_offset(29), 1, 1, "4"),
        ],
    )


def test_funnel_counts_only_in_order_stages_within_same_month(
    silver, contacts, payments
):
    promises_df = silver(
        PROMESAS,
        *[
            (offset, 1, None, 1.0, date_from_offset(offset))
            for offset in (30, 32, 45, 60)
        ],
    )
    funnel_df = compute_monthly_funnel(
        contacts(30, 40, 70),
        promises_df,
        payments((None, 1.0, 30), (None, 1.0, 44), (None, 1.0, 80)),
    )
    assert_rows_equal(
        funnel_df,
        [
            (date_from_offset(0), 1, 1, 1, 1.0, 1.0),
            (date_from_offset(31), 1, 1, 0, 1.0, 0.0),
            (date_from_offset(59), 1, 0, 0, 0.0, None),
        ],
    )


def test_contacts_before_notice_period_or_after_payoff_are_flagged(
    contacts, debts, payments
):
    flagged_df = find_contacts_while_paid_up(
        contacts(4, 5, 25, 26, 26), debts((10, 9.0, 20)), payments((10, 10.0, 25)), 15
    )
    assert_rows_equal(
        flagged_df,
        [(1, date_from_offset(4), 1, 0.0), (1, date_from_offset(26), 2, -1.0)],
    )


def test_reversal_reopens_settled_debt(debts, payments):
    roll_rates_df = compute_roll_rates(
        debts((10, 50.0, 0), (11, 20.0, 0)),
        payments((10, 50.0, 30), (10, -50.0, 31)),
        date_from_offset(0),
        FEBRUARY,
    )
    assert_rows_equal(
        roll_rates_df,
        [
            (JANUARY, "not_due", "settled", 1, 50.0, 0.5),
            (JANUARY, "not_due", "1-30", 1, 20.0, 0.5),
            (FEBRUARY, "settled", "31-60", 1, 0.0, 1.0),
            (FEBRUARY, "1-30", "31-60", 1, 20.0, 1.0),
        ],
    )


def test_settlement_forecast_compounds_monthly_transition_rate(debts, payments):
    forecast_df = forecast_settlement(
        debts((10, 8.0, -200), (11, 8.0, -200)),
        payments((10, 8.0, 3)),
        date_from_offset(0),
        JANUARY,
        3,
    )
    assert_rows_equal(
        forecast_df,
        [
            ("91+", 1, 1, 8.0, 0.5, 4.0),
            ("91+", 2, 1, 8.0, 0.75, 6.0),
            ("91+", 3, 1, 8.0, 0.875, 7.0),
        ],
    )


def test_vintage_curves_count_early_payments_from_first_month(debts, payments):
    payments_df = payments((10, 10.0, -40), (10, 15.0, 31), (10, 5.0, None))
    assert_rows_equal(
        compute_vintage_curves(
            debts((10, 100.0, 30), (11, 7.0, -1)),
            payments_df,
            date_from_offset(0),
            FEBRUARY,
        ),
        [
            (date_from_offset(0), 0, 1, 100.0, 10.0, 0.1),
            (date_from_offset(0), 1, 1, 100.0, 25.0, 0.25),
        ],
    )


def test_censored_debt_leaves_risk_set_without_lowering_survival(
    silver, debts, payments
):
    debts_df = debts((10, 1.0, 0), (11, 1.0, 25), (12, 1.0, 0), (13, 1.0, 0))
    survival_df = compute_survival_curves(
        debts_df,
        payments((10, 1.0, -3), (12, 1.0, 10)),
        silver(PRODUCTOS),
        date_from_offset(0),
        date_from_offset(30),
    )
    assert_rows_equal(
        survival_df.drop("categoria"),
        [
            (0, 4, 1, 0, 0.75),
            (5, 3, 0, 1, 0.75),
            (10, 2, 1, 0, 0.375),
            (30, 1, 0, 1, 0.375),
        ],
    )


def test_clustering_links_ids_and_phones_transitively_and_ignores_placeholders(
    silver, debts
):
    # Synthetic national IDs and phone numbers.
    customer_rows = [
        (3, "01-234-567", None),
        (2, "01234567", "900 111 222"),
        (1, "00000000", "900111222"),
        (4, "00000000", "01234567"),
        (5, "1234567", None),
    ]
    customers_df = silver(
        CLIENTES,
        *[
            (customer_id, dni, None, phone, None, None)
            for customer_id, dni, phone in customer_rows
        ],
    )
    assert_rows_equal(
        cluster_customers(customers_df, debts((10, 7.5, 0))),
        [
            (1, 1, 3, 7.5),
            (2, 1, 3, 7.5),
            (3, 1, 3, 7.5),
            (4, 4, 1, 0.0),
            (5, 5, 1, 0.0),
        ],
    )


def test_changes_between_two_extracts(spark, tmp_path):
    clientes = [
        (customer_id, None, None, None, None, None) for customer_id in (1, 2, 3)
    ]
    deuda = [(10, 1, None, 50.0, None, None), (11, 2, None, 9.0, None, None)]
    earlier_path = write_extracts(
        tmp_path / "earlier", clientes=clientes[:2], deuda=deuda
    )
    later_path = write_extracts(
        tmp_path / "later",
        clientes=clientes,
        deuda=deuda,
        pagos=[(1, 10, 1, 20.0, None)],
    )
    changes_df = changes_since(spark, later_path, earlier_path)
    assert_rows_equal(
        changes_df, [(1, "changed", 50.0, 30.0, 0, 0), (3, "new", None, 0.0, None, 0)]
    )
