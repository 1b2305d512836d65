"""Test the physical plan properties that jobs depend on to scale."""

from __future__ import annotations

import re

import pytest

from dunlake.commands import COMMANDS
from dunlake.reports.debts.exposure import rank_top_debtors
from dunlake.reports.debts.ledger import build_debt_ledger
from dunlake.sources.portfolio import open_portfolio
from tests.support import final_plan


def get_command_plan(spark, name, source) -> str:
    return final_plan(COMMANDS[name](spark, source))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles", "joins"),
    [
        ("portfolio_summary", 4, 2, 0),
        ("collection_funnel_monthly", 3, 2, 0),
        ("customer_running_balance", 2, 2, 0),
        ("contact_episodes", 1, 2, 0),
        ("contacts_without_arrears", 3, 3, 0),
        ("contact_outcome_transitions", 1, 3, 0),
        ("payment_allocation_oldest_first", 2, 1, 0),
        ("promise_fulfilment", 3, 4, 1),
        ("payment_contact_attribution", 2, 4, 1),
        ("delinquency_roll_rates", 2, 4, 1),
        ("recovery_vintage_curves", 2, 3, 1),
        ("approx_most_contacted_customers", 1, 2, 0),
    ],
)
def test_scan_shuffle_and_join_counts(
    spark, portfolio, spread_out, name, scans, shuffles, joins
):
    plan = get_command_plan(spark, name, portfolio)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        scans,
        shuffles,
        joins,
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_running_balance",
        "contact_episodes",
        "contact_frequency_breaches",
        "contacts_without_arrears",
        "promise_fulfilment",
        "payment_contact_attribution",
        "payment_reversal_matches",
        "channel_effectiveness",
    ],
)
def test_customer_window_input_is_preaggregated_by_day(spark, portfolio, name):
    window_input_pattern = r"Window .*\n.*Sort \[customer_id.*\n.*Exchange .*\n(?:.*(?:Project|Filter) .*\n)*(.*)"
    window_inputs = re.findall(
        window_input_pattern, get_command_plan(spark, name, portfolio)
    )
    daily_aggregate_pattern = (
        r"Aggregate\(keys?=\[customer_id[^\]]*(fecha|day|_groupingexpression)"
    )
    assert window_inputs
    assert all(re.search(daily_aggregate_pattern, line) for line in window_inputs)


def test_top_debtors_are_limited_before_shuffle(spark, portfolio):
    tables = open_portfolio(spark, portfolio)
    top_debtors_df = rank_top_debtors(
        build_debt_ledger(tables.deuda, tables.pagos, tables.productos), 20
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", final_plan(top_debtors_df)
    )


def test_only_top_debtor_names_are_shuffled(spark, portfolio, spread_out):
    assert re.search(
        "BroadcastHashJoin .*LeftSemi",
        get_command_plan(spark, "top_debtors_by_category", portfolio),
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpi_cliente_deduplicated",
        "debt_balances",
        "join_debt_product",
        "approx_debt_quantiles",
    ],
)
def test_broadcast_is_not_forced_for_unbounded_tables(
    spark, portfolio, spread_out, name
):
    assert "Broadcast" not in get_command_plan(spark, name, portfolio)
