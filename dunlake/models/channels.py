"""Recommend the contact channel most likely to lead to a payment from each debtor.

The model is trained on observed contacts, so its ranking reflects correlation. It does not prove that switching
channel causes a payment.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, total
from dunlake.functions.text import fold_text
from dunlake.models import regression
from dunlake.models.history import (
    HORIZON_DAYS,
    log_count,
    snapshot_days,
    snapshot_weight,
)
from dunlake.operators.combine import broadcast_if_small, lookup, union_by_name
from dunlake.operators.ordering import number_rows
from dunlake.periods import CUTOFF, PERIOD_START
from dunlake.reports.contacts.impact import with_payment_delay
from dunlake.reports.customers.totals import union_debts_and_payments
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.scratch import checkpoint

# Attribution window: a contact is successful if a payment follows within this many days.
RESPONSE_DAYS = 7

# Prior strength: at this many contacts, a customer's own rate has the same weight as the channel's. Also caps
# each customer's contribution to a channel's rate.
_PRIOR_CONTACTS = 10

# Prior strength: at this many contacts, a channel's own rate has the same weight as the global rate. This keeps
# low-volume channels, such as a misspelt code with a single success, from ranking highly by chance.
_PRIOR_CHANNEL_CONTACTS = 100

# Contacts without a channel count towards customer-level features, but this channel is never recommended.
_UNKNOWN_CHANNEL = ""

_SUCCESS_COLUMNS = ("followed", "promised")
_COUNT_COLUMNS = ("contacts", *_SUCCESS_COLUMNS)
_CUSTOMER_COUNT_COLUMNS = tuple(f"customer_{name}" for name in _COUNT_COLUMNS)


def build_channel_history(
    tables: Portfolio, snapshots: Sequence[date], cutoff: date
) -> DataFrame:
    """Aggregate contact outcomes per customer, channel and snapshot, up to the snapshot and over the next quarter.

    Channel names are normalized to ignore accents and punctuation. Each debtor has at least a row for the unknown
    channel. Every row also includes the customer's totals across channels and, for debtors, `balance_cents`.
    """
    contact_date = F.col("fecha_gestion")
    has_payment = F.col("delay_days").isNotNull()
    promise_dates_df = tables.promesas.select(
        "customer_id", F.col("fecha_promesa").alias("fecha_gestion")
    ).distinct()
    contacts_df = with_payment_delay(
        tables.gestiones.filter(contact_date <= max(snapshots)),
        tables.pagos,
        RESPONSE_DAYS,
    )
    contacts_df = lookup(
        contacts_df,
        promise_dates_df.withColumn("promise", F.lit(True)),
        ["customer_id", "fecha_gestion"],
    )
    debtors_df = (
        union_debts_and_payments(
            tables.deuda, tables.pagos.filter(F.col("fecha_pago") <= cutoff)
        )
        .groupBy("customer_id")
        .agg((total("owed_cents") - total("paid_cents")).alias("balance_cents"))
        .filter(F.col("balance_cents") > 0)
    )

    def aggregate_snapshot(snapshot: date) -> Column:
        is_past = contact_date <= snapshot
        in_horizon = F.datediff(contact_date, F.lit(snapshot)).between(1, HORIZON_DAYS)
        return F.struct(
            F.lit(snapshot).alias("snapshot"),
            F.count_if(is_past).alias("contacts"),
            F.count_if(is_past & has_payment).alias("followed"),
            F.count_if(is_past & F.col("promise")).alias("promised"),
            F.count_if(in_horizon).alias("next_contacts"),
            F.count_if(in_horizon & has_payment).alias("next_followed"),
        )

    customer_window = Window.partitionBy("customer_id", "snapshot")
    return (
        union_by_name(contacts_df, debtors_df)
        .groupBy(
            "customer_id",
            F.coalesce(fold_text(F.col("canal")), F.lit(_UNKNOWN_CHANNEL)).alias(
                "canal"
            ),
        )
        .agg(
            F.max("balance_cents").alias("balance_cents"),
            F.array(*map(aggregate_snapshot, snapshots)).alias("records"),
        )
        .select("customer_id", "canal", "balance_cents", F.inline("records"))
        .filter(
            (F.col("contacts") + F.col("next_contacts") > 0)
            | (F.col("snapshot") == max(snapshots))
        )
        .withColumns(
            {
                total_col: F.sum(count_col).over(customer_window)
                for total_col, count_col in zip(_CUSTOMER_COUNT_COLUMNS, _COUNT_COLUMNS)
            }
        )
        .withColumn("balance_cents", F.max("balance_cents").over(customer_window))
    )


def _smoothed_channel_rates(history_df: DataFrame) -> DataFrame:
    """Compute contact success rates per snapshot and channel, shrunk towards the rate across all channels."""
    customer_weight = _PRIOR_CONTACTS / F.greatest("contacts", F.lit(_PRIOR_CONTACTS))
    counts_df = history_df.groupBy("snapshot", "canal").agg(
        *[F.sum(F.col(name) * customer_weight).alias(name) for name in _COUNT_COLUMNS]
    )
    priors = [
        ((F.sum(name) + 1) / (F.sum("contacts") + 2)).alias(f"prior_{name}")
        for name in _SUCCESS_COLUMNS
    ]

    def smoothed_rate(name: str) -> Column:
        successes = F.col(name) + _PRIOR_CHANNEL_CONTACTS * F.col(f"prior_{name}")
        return (successes / (F.col("contacts") + _PRIOR_CHANNEL_CONTACTS)).alias(
            f"usual_{name}"
        )

    with_priors_df = lookup(
        counts_df, counts_df.groupBy("snapshot").agg(*priors), "snapshot"
    )
    return with_priors_df.select(
        "snapshot", "canal", *map(smoothed_rate, _SUCCESS_COLUMNS)
    )


def _channel_features() -> dict[str, Column]:
    features = {
        "share_of_contacts": F.col("contacts") / (F.col("customer_contacts") + 2),
        "log_customer_contacts": log_count("customer_contacts"),
    }
    for outcome in _SUCCESS_COLUMNS:
        channel_rate = F.col(f"usual_{outcome}")
        customer_channel_rate = (F.col(outcome) + _PRIOR_CONTACTS * channel_rate) / (
            F.col("contacts") + _PRIOR_CONTACTS
        )
        customer_rate = (F.col(f"customer_{outcome}") + 1) / (
            F.col("customer_contacts") + 5
        )
        features[f"{outcome}_by_channel"] = F.log(channel_rate)
        features[f"{outcome}_lift"] = F.log(customer_channel_rate / channel_rate)
        features[f"{outcome}_by_customer"] = F.log(customer_rate)
    return features


def _untried_channel_candidates(
    current_df: DataFrame, channels_df: DataFrame, score: Column
) -> DataFrame:
    """Build zero-count candidate rows that include each debtor's two best untried channels.

    Untried channels have the same ranking for every debtor. A debtor with `n` rows, one of which is for the unknown
    channel, therefore only needs to be joined to the top `n + 1` channels.
    """
    zero_counts_df = channels_df.withColumns(
        dict.fromkeys(_COUNT_COLUMNS + _CUSTOMER_COUNT_COLUMNS, F.lit(0))
    )
    ranked_df, _ = number_rows(zero_counts_df, [score.desc(), "canal"], "place")
    debtors_df = current_df.groupBy(
        "customer_id", "balance_cents", *_CUSTOMER_COUNT_COLUMNS
    ).count()
    debtor_ranks_df = debtors_df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("count") + 1))
    )
    candidates_df = lookup(
        debtor_ranks_df,
        broadcast_if_small(ranked_df.drop(*_CUSTOMER_COUNT_COLUMNS)),
        "place",
        "inner",
    )
    return candidates_df.join(current_df, ["customer_id", "canal"], "anti")


def score_channels(
    tables: Portfolio, cutoff: date, start: date = PERIOD_START
) -> DataFrame:
    """Predict the probability (`score`) of payment after contact for each debtor's tried and top untried channels."""
    snapshots = snapshot_days(cutoff - timedelta(days=RESPONSE_DAYS), start)
    features = _channel_features()
    history_df = checkpoint(build_channel_history(tables, snapshots, cutoff))
    rates_df = checkpoint(_smoothed_channel_rates(history_df))
    history_df = lookup(history_df, broadcast_if_small(rates_df), ["snapshot", "canal"])

    attempts = F.col("next_contacts")
    is_latest = F.col("snapshot") == max(snapshots)
    has_channel = F.col("canal") != _UNKNOWN_CHANNEL
    train_df = history_df.filter(~is_latest & (attempts > 0))
    weight = log_count(attempts) * snapshot_weight(cutoff)
    score = regression.fit(
        train_df, features, F.col("next_followed") / attempts, weight=weight
    ).predict(features)

    current_df = history_df.filter(is_latest & F.col("balance_cents").isNotNull())
    candidates_df = union_by_name(
        current_df.filter(has_channel),
        _untried_channel_candidates(
            current_df, rates_df.filter(is_latest & has_channel), score
        ),
    )
    return candidates_df.select(
        "customer_id", "balance_cents", "canal", "contacts", score.alias("score")
    )


def next_best_channel(
    spark: SparkSession, source: str, cutoff: date = CUTOFF, start: date = PERIOD_START
) -> DataFrame:
    """Recommend the contact channel most likely to lead to a payment for each customer with an outstanding balance.

    Returns `customer_id`, `deuda_pendiente`, the best `canal` with its `score` and `past_contacts` count, and
    `fallback_canal` and `fallback_score` for the second-best channel.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "canal")
    ranked_df = score_channels(open_portfolio(spark, source), cutoff, start).select(
        "customer_id",
        from_cents("balance_cents").alias("deuda_pendiente"),
        "canal",
        "score",
        F.col("contacts").alias("past_contacts"),
        F.lead("canal").over(rank_window).alias("fallback_canal"),
        F.lead("score").over(rank_window).alias("fallback_score"),
        F.row_number().over(rank_window).alias("place"),
    )
    return ranked_df.filter(F.col("place") == 1).drop("place")
