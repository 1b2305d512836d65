"""FIFO allocation of each customer's payments to their debts, oldest debt first.

Running totals map a customer's debts and payments to intervals of cumulative cents, and each payment is
allocated to the debts whose intervals it overlaps. Overlaps are found by merging the interval boundaries of
both sides, which avoids a many-to-many join and lets a skewed customer be processed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, to_cents
from dunlake.operators.combine import union_by_name
from dunlake.operators.ordering import MAX_GROUP_ROWS, Windows, apply_skew_aware_windows
from dunlake.sources.portfolio import open_portfolio
from dunlake.tables import DEUDA, PAGOS, TableSpec

_IS_PAYMENT_BY_SIDE = {"debt": False, "payment": True}


def allocate_oldest_first(
    deuda: DataFrame, pagos: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return one row per payment-to-debt allocation. Overpayments have a null `debt_id`.

    Rows with the same customer and id are aggregated into one item, which is included only if its total is
    positive. Items are ordered by their earliest date (nulls last), then by id.
    """
    entries = union_by_name(
        _select_entries(deuda, DEUDA, is_payment=False),
        _select_entries(pagos, PAGOS, is_payment=True),
    )
    return apply_skew_aware_windows(entries, "customer_id", _allocate, max_group_rows)


def _select_entries(df: DataFrame, table: TableSpec, is_payment: bool) -> DataFrame:
    entries = df.select(
        "customer_id", F.lit(is_payment), table.id, to_cents(table.amount), table.date
    )
    return entries.toDF("customer_id", "is_payment", "id", "cents", "day")


def _allocate(entries: DataFrame, windows: Windows) -> DataFrame:
    items = (
        entries.groupBy("customer_id", "is_payment", "id")
        .agg(
            F.sum("cents").alias("cents"),
            F.min("day").alias("day"),
            F.min("day").isNull().alias("undated"),
        )
        .filter(F.col("cents") > 0)
    )
    intervals = windows.running_total(
        items, ["customer_id", "is_payment"], ["undated", "day", "id"], "cents", "end"
    )
    segments = windows.forward_fill(
        _compute_item_boundaries(intervals),
        ["customer_id"],
        ["position"],
        list(_IS_PAYMENT_BY_SIDE),
    )
    return segments.filter(F.col("payment.id").isNotNull()).select(
        "customer_id",
        F.col("payment.id").alias("payment_id"),
        F.col("debt.id").alias("debt_id"),
        from_cents(F.least("payment.end", "debt.end") - F.col("position")).alias(
            "allocated"
        ),
    )


def _compute_item_boundaries(items: DataFrame) -> DataFrame:
    """Return one row per customer and `position` at which an item's interval starts or ends.

    The `debt` and `payment` structs hold the `id` and `end` of the item starting at that position. Both fields
    are null where that side's last interval ends, and the struct itself is null where that side has no boundary.
    """
    is_start = F.col("begins")
    boundaries = items.withColumn("begins", F.explode(F.lit([True, False])))
    position = F.when(is_start, F.col("end") - F.col("cents")).otherwise(F.col("end"))

    def build_transition(is_payment: bool) -> Column:
        matches_side = F.col("is_payment") == is_payment
        item_fields = [
            F.max(F.when(matches_side & is_start, F.col(name))).alias(name)
            for name in ("id", "end")
        ]
        return F.when(F.bool_or(matches_side), F.struct(*item_fields))

    transitions = [
        build_transition(is_payment).alias(side)
        for side, is_payment in _IS_PAYMENT_BY_SIDE.items()
    ]
    return boundaries.groupBy("customer_id", position.alias("position")).agg(
        *transitions
    )


def payment_allocation_oldest_first(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each customer's payments to their debts, oldest first (Gold only credits them at customer level)."""
    tables = open_portfolio(spark, source)
    return allocate_oldest_first(tables.deuda, tables.pagos)
