"""Predict the share of each open debt that will be collected in the next quarter."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import (
    clamp,
    from_cents,
    outstanding_balance,
    safe_divide,
    to_cents,
)
from dunlake.models import regression
from dunlake.models.history import (
    HORIZON_DAYS,
    days_before_snapshot,
    expand_to_snapshots,
    customer_features,
    customer_history,
    log_count,
    recency_decay,
    snapshot_days,
    snapshot_weight,
)
from dunlake.operators.combine import lookup
from dunlake.periods import PERIOD_START, TRAINING_CUTOFF
from dunlake.reports.debts.ledger import consolidate_debts, with_payment_aggregates
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.scratch import materialize_to_parquet

# Knots of the piecewise linear debt age features, in days overdue.
_AGE_KNOTS = (-120, -90, -60, -30, 0, 30, 60, 120, 240)


def build_open_debt_snapshots(
    snapshot_dates: Sequence[date], deuda: DataFrame, pagos: DataFrame
) -> DataFrame:
    """Return one row per debt and snapshot with an open balance, with payments to date and `actual_share`.

    A debt's payment aggregates for all snapshots share one row, so they are shuffled and joined only once.
    """

    def aggregate_payments(snapshot_date: date) -> Column:
        age = F.datediff(F.lit(snapshot_date), "fecha_pago")
        cents = F.col("cents")
        is_instalment = (age >= 0) & (cents > 0)
        return F.struct(
            F.sum(F.when(age >= 0, cents)).alias("paid_cents"),
            F.count_if(is_instalment).alias("instalments"),
            F.min(F.when(is_instalment, age)).alias("days_since_instalment"),
            F.sum(F.when(age.between(-HORIZON_DAYS, -1), cents)).alias(
                "recovered_cents"
            ),
        )

    debts = consolidate_debts(deuda).drop("product_id", "estado")
    snapshot_index = F.array_position(
        F.lit(list(snapshot_dates)), F.col("snapshot")
    ).cast("int")
    return (
        expand_to_snapshots(
            with_payment_aggregates(
                debts, pagos, payments=F.array(*map(aggregate_payments, snapshot_dates))
            ),
            snapshot_dates,
        )
        .withColumn("payments", F.element_at("payments", snapshot_index))
        .select(*debts.columns, "snapshot", "payments.*")
        .withColumn("balance_cents", outstanding_balance("owed_cents", "paid_cents"))
        .filter(F.col("balance_cents") > 0)
        .withColumn(
            "actual_share",
            clamp(safe_divide("recovered_cents", "balance_cents"), 0.0, 1.0),
        )
    )


def _debt_features() -> dict[str, Column]:
    days_overdue = days_before_snapshot("fecha_vencimiento")
    payment_recency = recency_decay(F.col("days_since_instalment"), 45)
    three_instalment_share = clamp(
        safe_divide(3 * safe_divide("paid_cents", "instalments"), "balance_cents"),
        0.0,
        1.0,
    )
    share_paid = clamp(safe_divide("paid_cents", "owed_cents"), 0.0, 1.0)
    return {
        **{
            f"age_span_{i}": clamp((days_overdue - low) / (high - low), 0.0, 1.0)
            for i, (low, high) in enumerate(zip(_AGE_KNOTS, _AGE_KNOTS[1:]))
        },
        "undated": days_overdue.isNull(),
        "log_balance": F.log10("balance_cents") - 5,
        "share_paid": share_paid,
        "remnant": share_paid > 0.97,
        "started": F.col("days_since_instalment").isNotNull(),
        "log_instalments": log_count("instalments"),
        "active": payment_recency,
        "very_active": recency_decay(F.col("days_since_instalment"), 15),
        "three_instalments": three_instalment_share,
        "active_pace": payment_recency * three_instalment_share,
    }


def predict_recovery(
    tables: Portfolio, start: date, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Return the predicted and actual share of the balance paid next quarter for each debt open on `cutoff`."""
    snapshot_dates = snapshot_days(cutoff, start)
    features = _debt_features() | customer_features()
    history = customer_history(
        snapshot_dates, tables.deuda, tables.pagos, tables.gestiones
    )
    debts = build_open_debt_snapshots(snapshot_dates, tables.deuda, tables.pagos)
    examples = materialize_to_parquet(
        lookup(debts, history.drop("pays_in_horizon"), ["customer_id", "snapshot"])
    )

    training_df = examples.filter(F.col("snapshot") < cutoff)
    train = partial(
        regression.fit,
        training_df,
        features,
        F.col("actual_share"),
        weight=snapshot_weight(cutoff),
    )
    model = regression.load_or_train_model(examples.sparkSession, model_path, train)
    return (
        examples.filter(F.col("snapshot") == cutoff)
        .withColumns(
            {
                "saldo": from_cents("balance_cents"),
                "predicted_share": model.predict(features),
            }
        )
        .withColumn("expected_amount", F.col("saldo") * F.col("predicted_share"))
        .select(
            "debt_id", "saldo", "predicted_share", "expected_amount", "actual_share"
        )
    )


def expected_recovery_amounts(
    spark: SparkSession,
    source: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
    start: date = PERIOD_START,
) -> DataFrame:
    """Train on all quarters since `start` and predict the share of each debt's balance collected in the next one."""
    return predict_recovery(open_portfolio(spark, source), start, cutoff, model_path)
