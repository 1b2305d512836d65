"""Test that results based on sampled partition boundaries or generated IDs are unchanged after shuffle output loss."""

from __future__ import annotations

import pytest

from dunlake.identity.fuzzy import match_customers
from dunlake.reports.customers.overview import compute_balance_deciles
from dunlake.reports.customers.totals import compute_customer_totals
from dunlake.reports.payments.allocation import allocate_oldest_first
from dunlake.sources.portfolio import open_portfolio
from tests.support import assert_rows_equal

RESULT_BUILDERS = {
    "sliced allocation": lambda tables: allocate_oldest_first(
        tables.deuda, tables.pagos, max_group_rows=0
    ),
    "global ranks": lambda tables: compute_balance_deciles(
        compute_customer_totals(tables.clientes, tables.deuda, tables.pagos)
    ),
    "fuzzy matches": lambda tables: match_customers(tables.clientes, 0.8),
}


def lose_shuffle_output(spark) -> None:
    """Simulate executor loss by unregistering its shuffle map outputs, as the scheduler does."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", RESULT_BUILDERS)
def test_result_is_unchanged_after_shuffle_loss(spark, portfolio, spread_out, name):
    result = RESULT_BUILDERS[name](open_portfolio(spark, portfolio))
    expected = result.collect()
    lose_shuffle_output(spark)
    assert_rows_equal(result, expected)
