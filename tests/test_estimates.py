"""Check the approximate reports against exact results."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pytest

from dunlake.crosscheck import with_shared_views
from dunlake.reports.contacts.reach import (
    approx_customers_reached,
    approx_most_contacted_customers,
)
from dunlake.reports.debts.exposure import (
    DEBT_SIZE_PROBABILITIES,
    approx_debt_quantiles,
)
from tests.support import open_duckdb


@pytest.fixture(params=["large_portfolio", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(source, statement):
    return open_duckdb(source).sql(with_shared_views(statement)).fetchall()


def test_approx_customers_reached_is_within_tolerance(spark, source):
    exact_rows = query_exact_results(
        source,
        """SELECT ['both', 'month', 'canal', 'all'][grouping(month_start, canal) + 1], month_start, canal,
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', fecha_gestion)::DATE AS month_start FROM silver_gestiones)
           GROUP BY CUBE (month_start, canal) HAVING count(*) > 0""",
    )
    estimates = {
        row[:3]: row for row in approx_customers_reached(spark, source).collect()
    }

    assert len(estimates) == len(exact_rows)
    for *group_key, contact_count, customer_count in exact_rows:
        assert estimates[tuple(group_key)].num_gestiones == contact_count
        assert estimates[tuple(group_key)].approx_clientes == pytest.approx(
            customer_count, rel=0.04
        )


def test_approx_most_contacted_customers_are_within_error_bounds(spark, source):
    exact_counts = Counter(
        dict(
            query_exact_results(
                source,
                "SELECT customer_id, count(*) FROM silver_gestiones GROUP BY ALL",
            )
        )
    )
    total = exact_counts.total()
    estimates = {
        row.customer_id: row
        for row in approx_most_contacted_customers(spark, source).collect()
    }

    assert set(estimates) >= {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.001 * total
    }
    for customer_id, row in estimates.items():
        assert exact_counts[customer_id] >= 0.0005 * total
        assert abs(row.approx_gestiones - exact_counts[customer_id]) <= 0.0005 * total
        assert row.total_gestiones == total


def test_approx_debt_quantiles_are_within_rank_tolerance(spark, source):
    amounts = defaultdict(list)
    base_query = "SELECT categoria, monto_deuda FROM silver_deuda LEFT JOIN silver_productos USING (product_id)"
    for category, amount in sorted(
        query_exact_results(source, f"{base_query} WHERE isfinite(monto_deuda)"),
        key=lambda row: row[1],
    ):
        amounts[category].append(amount)
    estimates = approx_debt_quantiles(spark, source).collect()

    assert Counter(row[:2] for row in estimates) == Counter(
        (c, p) for c in amounts for p in DEBT_SIZE_PROBABILITIES
    )
    for category, probability, num_values, estimate in estimates:
        values = amounts[category]
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = 0.001 * len(values) + 1
        assert num_values == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )
