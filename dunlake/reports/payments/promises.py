"""Promise-to-pay fulfilment report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, or_zero, to_cents
from dunlake.operators.combine import lookup, union_by_name
from dunlake.periods import CUTOFF
from dunlake.sources.portfolio import open_portfolio

# Payments count toward a promise from the promise date through this many days later, inclusive.
PROMISE_WINDOW_DAYS = 14

_ACCOUNT_KEYS = ("customer_id", "debt_id")


def _sum_payments_in_windows(
    promesas: DataFrame, pagos: DataFrame, window_days: int
) -> DataFrame:
    """Compute `paid_cents` per account and promise date. A null `debt_id` covers all of the customer's payments.

    To avoid a range join, promises and payments are unioned and aggregated to one row per account and date.
    A forward-looking window sum then gives the total for each promise date.
    """
    debt_id = F.col("debt_id")
    exploded_debt_id = F.explode(
        F.when(debt_id.isNull(), F.array(debt_id)).otherwise(
            F.array(debt_id, F.lit(None))
        )
    ).alias("debt_id")
    timeline = union_by_name(
        pagos.select(
            "customer_id",
            exploded_debt_id,
            F.col("fecha_pago").alias("day"),
            to_cents("monto_pago").alias("cents"),
        ),
        promesas.select(
            *_ACCOUNT_KEYS,
            F.col("fecha_promesa").alias("day"),
            F.lit(True).alias("promised"),
        ),
    )
    lookahead_window = (
        Window.partitionBy(*_ACCOUNT_KEYS)
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, window_days)
    )
    return (
        timeline.groupBy(*_ACCOUNT_KEYS, "day")
        .agg(F.sum("cents").alias("cents"), F.bool_or("promised").alias("promised"))
        .withColumn("paid_cents", F.sum("cents").over(lookahead_window))
        .filter("promised")
        .select(*_ACCOUNT_KEYS, F.col("day").alias("fecha_promesa"), "paid_cents")
    )


def evaluate_promises(
    promesas: DataFrame,
    pagos: DataFrame,
    cutoff: date,
    window_days: int = PROMISE_WINDOW_DAYS,
) -> DataFrame:
    """Add `paid_in_window` and `outcome` (invalid, kept, open, partial or broken) to each promise row.

    A promise with a `debt_id` is evaluated against the customer's payments on that debt, and one without against
    all of their payments. Totals are net of reversals, and a payment counts toward every promise it matches.
    """
    window_totals = _sum_payments_in_windows(promesas, pagos, window_days)
    promise_date = F.col("fecha_promesa")
    paid_cents = or_zero("paid_cents")
    promised_cents = or_zero(to_cents("monto_prometido"))
    outcome = (
        F.when(promise_date.isNull() | (promised_cents <= 0), "invalid")
        .when(paid_cents >= promised_cents, "kept")
        .when(F.date_add(promise_date, window_days) > cutoff, "open")
        .when(paid_cents > 0, "partial")
        .otherwise("broken")
    )
    return lookup(promesas, window_totals, [*_ACCOUNT_KEYS, "fecha_promesa"]).select(
        *promesas.columns,
        F.when(promise_date.isNotNull(), from_cents(paid_cents)).alias(
            "paid_in_window"
        ),
        outcome.alias("outcome"),
    )


def promise_fulfilment(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Classify each promise to pay as kept, partially kept, broken, still open or invalid."""
    tables = open_portfolio(spark, source)
    return evaluate_promises(tables.promesas, tables.pagos, cutoff)
