"""Predict whether a promise to pay will be kept, as of the date it is made."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import clamp, or_zero, safe_divide, to_cents
from dunlake.models import regression
from dunlake.models.history import log_count, recency_decay, with_referenced_debt
from dunlake.operators.combine import lookup, union_by_name
from dunlake.periods import CUTOFF, TRAINING_CUTOFF
from dunlake.reports.payments.promises import PROMISE_WINDOW_DAYS, evaluate_promises
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.scratch import checkpoint
from dunlake.tables import PROMESAS

_HISTORY_METRICS = (
    "payments",
    "paid_cents",
    "contacts",
    "closed_promises",
    "kept_promises",
)


def build_promise_history(
    promises: DataFrame, pagos: DataFrame, gestiones: DataFrame
) -> DataFrame:
    """Compute running totals per customer and promise date, over events strictly before that date.

    An earlier promise is counted on the last day of its window, when its outcome is final.
    Contacts, by far the largest input, are bucketed to month end. The window function runs over one row per
    customer and day, so its partition size is bounded by the date range.
    """
    day, one = F.col("day"), F.lit(1)
    payments = pagos.select(
        "customer_id",
        F.col("fecha_pago").alias("day"),
        to_cents("monto_pago").alias("paid_cents"),
    )
    timeline = union_by_name(
        promises.select(
            "customer_id",
            F.col("fecha_promesa").alias("day"),
            F.lit(True).alias("promised"),
        ),
        promises.select(
            "customer_id",
            F.date_add("fecha_promesa", PROMISE_WINDOW_DAYS).alias("day"),
            one.alias("closed_promises"),
            F.col("kept").cast("int").alias("kept_promises"),
        ),
        payments.filter(F.col("paid_cents") > 0).withColumn("payments", one),
        gestiones.select(
            "customer_id",
            F.last_day("fecha_gestion").alias("day"),
            one.alias("contacts"),
        ),
    )
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.filter(day.isNotNull())
        .groupBy("customer_id", day)
        .agg(
            F.bool_or("promised").alias("promised"),
            *[F.sum(name).alias(name) for name in _HISTORY_METRICS],
        )
        .select(
            "customer_id",
            day.alias("fecha_promesa"),
            "promised",
            F.datediff(
                day, F.max(F.when(F.col("payments") > 0, day)).over(history_window)
            ).alias("days_since_payment"),
            *[
                or_zero(F.sum(name).over(history_window)).alias(f"past_{name}")
                for name in _HISTORY_METRICS
            ],
        )
        .filter("promised")
    )


def _promise_features() -> dict[str, Column]:
    promised_cents = to_cents("monto_prometido")
    share_of_debt = clamp(safe_divide(promised_cents, "owed_cents"), 0.0, 1.0)
    days_overdue = F.datediff("fecha_promesa", "fecha_vencimiento")
    avg_payment = safe_divide("past_paid_cents", "past_payments")
    kept_count = F.col("past_kept_promises")
    closed_count = F.col("past_closed_promises")
    return {
        "log_amount": F.log10(promised_cents) - 4,
        "names_no_debt": F.col("debt_id").isNull(),
        "own_debt": F.col("is_own_debt"),
        "share_of_debt": share_of_debt,
        "root_share_of_debt": F.sqrt(share_of_debt),
        "overdue_90": clamp(days_overdue / 90, 0.0, 1.0),
        "overdue_360": clamp(days_overdue / 360, 0.0, 1.0),
        "above_usual_payment": clamp(
            or_zero(F.log10(safe_divide(promised_cents, avg_payment))), -1.0, 1.0
        ),
        "kept_odds": F.log((kept_count + 2) / (closed_count - kept_count + 2)),
        "payments_per_contact": F.log(
            (F.col("past_payments") + 1) / (F.col("past_contacts") + 4)
        ),
        "log_payments": log_count("past_payments"),
        "log_closed_promises": log_count(closed_count),
        "paid_lately": recency_decay(F.col("days_since_payment"), 45),
        "just_paid": recency_decay(F.col("days_since_payment"), 7),
    }


def score_promises(
    tables: Portfolio,
    training_cutoff: date,
    cutoff: date,
    model_path: str | None = None,
) -> DataFrame:
    """Score the promises made after `training_cutoff` whose window has closed by `cutoff`.

    The model is trained only on promises whose window had closed by `training_cutoff`.
    """
    valid_promises = evaluate_promises(tables.promesas, tables.pagos, cutoff).filter(
        F.col("outcome") != "invalid"
    )
    promises = checkpoint(
        valid_promises.select(
            *PROMESAS.columns, (F.col("outcome") == "kept").alias("kept")
        )
    )
    history = build_promise_history(promises, tables.pagos, tables.gestiones)
    examples = checkpoint(
        lookup(
            with_referenced_debt(promises, tables.deuda),
            history,
            ["customer_id", "fecha_promesa"],
        )
    )

    features = _promise_features()
    promise_date = F.col("fecha_promesa")
    window = timedelta(days=PROMISE_WINDOW_DAYS)
    train = partial(
        regression.fit,
        examples.filter(promise_date <= training_cutoff - window),
        features,
        F.col("kept"),
    )
    model = regression.load_or_train_model(examples.sparkSession, model_path, train)
    scoring_df = examples.filter(
        (promise_date > training_cutoff) & (promise_date <= cutoff - window)
    )
    return scoring_df.select(
        *PROMESAS.columns, model.predict(features).alias("score"), "kept"
    )


def promise_kept_scores(
    spark: SparkSession,
    source: str,
    training_cutoff: date = TRAINING_CUTOFF,
    cutoff: date = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict whether each recent promise will be kept, using only data available when it was made.

    To score promises that are still open, set `cutoff` to two weeks from today; `kept` then means kept so far.
    """
    return score_promises(
        open_portfolio(spark, source), training_cutoff, cutoff, model_path
    )
