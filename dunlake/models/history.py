"""Point-in-time customer features for each snapshot date.

A model is trained on earlier snapshots, whose following quarter has ended by the cutoff, and scores the
snapshot at the cutoff. Each customer's events are shuffled once and aggregated by day, and all of
their snapshots are then computed within the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlake.functions.money import clamp, or_zero, safe_divide, to_cents, total
from dunlake.operators.combine import lookup, union_by_name
from dunlake.operators.spreading import split_by_key
from dunlake.periods import PERIOD_START
from dunlake.reports.debts.ledger import consolidate_debts

# Prediction horizon in days (one quarter).
HORIZON_DAYS = 92

# Half-life of a training example's weight, in days of snapshot age.
_HALF_LIFE_DAYS = 184

_DEBT, _PAYMENT, _CONTACT, _PROMISE, _LISTING = range(5)

# Per-customer event counts, as (event type, min age, max age) with ages in days as of the snapshot date.
# Debts are known in advance, so those due after the snapshot are also counted, with a negative age.
_EVENT_COUNT_WINDOWS = {
    "payments_30": (_PAYMENT, 0, 29),
    "payments_60": (_PAYMENT, 30, 59),
    "payments_180": (_PAYMENT, 60, 179),
    "payments_ever": (_PAYMENT, 0, math.inf),
    "contacts_30": (_CONTACT, 0, 29),
    "contacts_90": (_CONTACT, 30, 89),
    "contacts_ever": (_CONTACT, 0, math.inf),
    "promises_14": (_PROMISE, 0, 13),
    "promises_90": (_PROMISE, 14, 89),
    "promises_ever": (_PROMISE, 0, math.inf),
    "due_late_next_quarter": (_DEBT, -HORIZON_DAYS, -61),
    "due_soon": (_DEBT, -60, -1),
    "due_30": (_DEBT, 0, 29),
    "due_90": (_DEBT, 30, 89),
    "due_180": (_DEBT, 90, 179),
    "due_720": (_DEBT, 180, 719),
}


def snapshot_days(cutoff: date, start: date = PERIOD_START) -> list[date]:
    """Return the cutoff plus one training snapshot date before each quarter completed since `start`."""
    num_quarters = max(round((cutoff - start).days / HORIZON_DAYS), 1)
    return [
        cutoff - timedelta(days=HORIZON_DAYS * offset)
        for offset in range(num_quarters + 1)
    ]


def snapshot_weight(cutoff: date) -> Column:
    """Return the sample weight. A portfolio drifts as it ages, so recent quarters are weighted higher."""
    return recency_decay(F.datediff(F.lit(cutoff), "snapshot"), _HALF_LIFE_DAYS)


def expand_to_snapshots(df: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per `snapshot` date."""
    return df.withColumn("snapshot", F.explode(F.lit(list(snapshot_dates))))


def days_before_snapshot(date_col: str) -> Column:
    """Return the number of days from `date_col` to the snapshot, negative for dates after it."""
    return F.datediff("snapshot", date_col)


def in_horizon(date_col: str) -> Column:
    """Return whether `date_col` falls in the quarter after the snapshot."""
    return days_before_snapshot(date_col).between(-HORIZON_DAYS, -1)


def recency_decay(days_since: Column, half_life: float) -> Column:
    """Decay exponentially from 1 towards 0 as `days_since` grows. Null (no event) maps to 0."""
    return or_zero(F.exp(days_since * (-math.log(2) / half_life)))


def log_count(count: Column | str) -> Column:
    """Log-transform a count so that a high-volume account does not dominate the fit."""
    return F.log1p(or_zero(count))


def with_referenced_debt(df: DataFrame, deuda: DataFrame) -> DataFrame:
    """Add the referenced debt's `owed_cents` and due date, and `is_own_debt`, to payments or promises."""
    debts = (
        consolidate_debts(deuda)
        .withColumnRenamed("customer_id", "debtor_id")
        .drop("product_id", "estado")
    )
    is_own_debt = F.col("debtor_id").eqNullSafe(F.col("customer_id"))
    return (
        lookup(df, debts, "debt_id")
        .withColumn("is_own_debt", is_own_debt)
        .drop("debtor_id")
    )


def customer_history(
    snapshot_dates: Sequence[date],
    deuda: DataFrame,
    pagos: DataFrame,
    gestiones: DataFrame,
    promesas: DataFrame | None = None,
    clientes: DataFrame | None = None,
) -> DataFrame:
    """Build the inputs to `customer_features`, with one row per `customer_id` and `snapshot`.

    Only the label `pays_in_horizon` uses information from after the snapshot. If `clientes` is given, the result
    covers exactly those customers, with or without history.
    """

    def select_events(
        df: DataFrame, kind: int, date_col: str, *amount_cols: str
    ) -> DataFrame:
        cents = [to_cents(name).alias("cents") for name in amount_cols]
        return df.select(
            "customer_id",
            F.lit(kind).alias("kind"),
            F.col(date_col).alias("day"),
            *cents,
        )

    event_dfs = [
        select_events(deuda, _DEBT, "fecha_vencimiento", "monto_deuda"),
        select_events(pagos, _PAYMENT, "fecha_pago", "monto_pago").filter(
            F.col("cents") > 0
        ),
        select_events(gestiones, _CONTACT, "fecha_gestion"),
    ]
    if promesas is not None:
        event_dfs.append(select_events(promesas, _PROMISE, "fecha_promesa"))
    if clientes is not None:
        event_dfs.append(clientes.select("customer_id", F.lit(_LISTING).alias("kind")))

    history = union_by_name(
        *[
            _aggregate_events(part, snapshot_dates)
            for part in split_by_key(union_by_name(*event_dfs), "customer_id")
        ]
    )
    return (history if clientes is None else history.filter("is_listed")).drop(
        "is_listed"
    )


def _aggregate_events(events: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    age = F.col("age")
    kind = F.col("kind")
    cents = F.col("cents")
    daily_totals = events.groupBy("customer_id", kind, "day").agg(
        F.count("*").alias("n"), F.sum(cents).alias("cents")
    )
    conditions = {
        name: (kind == event_kind) & age.between(*bounds)
        for name, (event_kind, *bounds) in _EVENT_COUNT_WINDOWS.items()
    }
    counts = [
        total(F.when(condition, F.col("n"))).alias(name)
        for name, condition in conditions.items()
    ]
    is_past_payment = (kind == _PAYMENT) & (age >= 0)
    return (
        expand_to_snapshots(daily_totals, snapshot_dates)
        .withColumn("age", days_before_snapshot("day"))
        .filter(kind.isin(_DEBT, _PAYMENT, _LISTING) | (age >= 0))
        .groupBy("customer_id", "snapshot")
        .agg(
            *counts,
            F.min(F.when(is_past_payment, age)).alias("days_since_payment"),
            F.min(F.when(kind == _CONTACT, age)).alias("days_since_contact"),
            F.sum(F.when(is_past_payment, cents)).alias("customer_paid"),
            F.sum(F.when((kind == _DEBT) & (age >= 0), cents)).alias("customer_due"),
            F.bool_or((kind == _PAYMENT) & in_horizon("day")).alias("pays_in_horizon"),
            F.bool_or(kind == _LISTING).alias("is_listed"),
        )
    )


def customer_features() -> dict[str, Column]:
    """Return feature expressions over `customer_history`, defined even for customers with no history."""
    recovery_rate = clamp(safe_divide("customer_paid", "customer_due"), 0.0, 1.0)
    return {
        **{f"log_{name}": log_count(name) for name in _EVENT_COUNT_WINDOWS},
        "paid_lately": recency_decay(F.col("days_since_payment"), 45),
        "contacted_lately": recency_decay(F.col("days_since_contact"), 45),
        "has_paid": F.col("days_since_payment").isNotNull(),
        "nothing_due_yet": or_zero("customer_due") <= 0,
        "recovered": recovery_rate,
        "root_recovered": F.sqrt(recovery_rate),
        "up_to_date": recovery_rate > 0.99,
    }
