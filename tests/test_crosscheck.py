"""Check every job that has a reference SQL file against DuckDB's result for that query."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

import dunlake
from dunlake.commands import COMMANDS
from dunlake.crosscheck import load_statement
from dunlake.reports.contacts.cadence import compute_outcome_transitions
from dunlake.reports.payments.allocation import allocate_oldest_first
from dunlake.sources.portfolio import open_portfolio
from tests.support import assert_matches_sql, open_duckdb, final_plan

PACKAGE = Path(dunlake.__file__).parent
STATEMENTS = {
    path.stem: path.relative_to(PACKAGE).with_suffix("").as_posix()
    for path in sorted(PACKAGE.glob("*/**/*.sql"))
    if path.parent.name != "llm"
}

parametrize_jobs = pytest.mark.parametrize("name", STATEMENTS)


def crosscheck_job(spark, name, source):
    result_df = COMMANDS[name](spark, source)
    assert_matches_sql(result_df, open_duckdb(source), load_statement(STATEMENTS[name]))
    return result_df


@parametrize_jobs
def test_job_matches_sql_on_portfolio_without_expensive_operators(
    spark, portfolio, name
):
    plan = final_plan(crosscheck_job(spark, name, portfolio))

    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"Window .*\n.*Sort .*\n(.*ShuffleQueryStage.*\n)?.*Exchange SinglePartition",
        plan,
    )


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_across_partitions(
    spark, awkward, spread_out, name
):
    crosscheck_job(spark, name, awkward)


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, empty, name):
    crosscheck_job(spark, name, empty)


@pytest.mark.parametrize(
    "max_group_rows", [0, 50], ids=["all sliced", "bulk accounts sliced"]
)
@pytest.mark.parametrize("source", ["portfolio", "awkward"])
def test_splitting_large_groups_preserves_results(
    spark, request, spread_out, source, max_group_rows
):
    folder = request.getfixturevalue(source)
    tables = open_portfolio(spark, folder)
    results = {
        "contact_outcome_transitions": compute_outcome_transitions(
            tables.gestiones, max_group_rows
        ),
        "payment_allocation_oldest_first": allocate_oldest_first(
            tables.deuda, tables.pagos, max_group_rows
        ),
    }
    for name, result_df in results.items():
        assert_matches_sql(
            result_df, open_duckdb(folder), load_statement(STATEMENTS[name])
        )
