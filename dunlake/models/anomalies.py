"""Detect anomalous payments with a histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

Each signal assigns a payment to one of a few dozen bins, and a histogram over all payments gives each bin's
frequency. A payment's rarity on a signal is n if one in n payments falls in a bin no more frequent than its own.
Rarities are summed, so one extreme signal outweighs several mildly unusual ones. The method is unsupervised, and
each score is reported with the signal that contributed most.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.expressions import double_array
from dunlake.functions.money import clamp, safe_divide, to_cents
from dunlake.models.history import with_referenced_debt
from dunlake.operators.combine import lookup
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.scratch import checkpoint

REVIEW_ONE_IN = 100

# All signals share these bins, so histograms have a fixed size.
_BINS = range(-24, 25)


def _to_bin(value: Column) -> Column:
    return F.when(value.isNotNull(), clamp(F.rint(value), _BINS[0], _BINS[-1]))


def _signal_bins() -> dict[str, Column]:
    """Return each signal's bin expression. The bin is null where the signal does not apply, which scores as normal."""
    cents = F.col("cents")
    payment_date = F.col("fecha_pago")
    other_payment_count = F.col("customer_payments") - 1
    mean_log_amount = F.when(
        other_payment_count >= 2,
        (F.col("customer_log_sizes") - F.log2(cents)) / other_payment_count,
    )
    days_late = F.datediff(payment_date, "fecha_vencimiento")
    bins = {
        "amount": _to_bin(F.log2(F.abs(cents)) / 2),
        "amount_for_customer": _to_bin((F.log2(cents) - mean_log_amount) / 2),
        "share_of_debt": _to_bin(F.log2(safe_divide(F.abs(cents), "owed_cents"))),
        "timing": _to_bin(F.signum(days_late) * F.log2(1 + F.abs(days_late) / 15)),
        "weekday": F.weekday(payment_date),
        "undated": payment_date.isNull(),
        "reversal": cents < 0,
        "no_amount": cents.isNull() | (cents == 0),
        "foreign_debt": F.when(F.col("debt_id").isNotNull(), ~F.col("is_own_debt")),
    }
    return {signal: value.cast("int") for signal, value in bins.items()}


def _with_payment_context(payments_df: DataFrame, debts_df: DataFrame) -> DataFrame:
    """Enrich each payment with `cents`, its customer's payment amount statistics and the debt it references."""
    amounts_df = payments_df.withColumn("cents", to_cents("monto_pago"))
    log_amount = F.log2("cents")
    customer_stats_df = amounts_df.groupBy("customer_id").agg(
        F.count(log_amount).alias("customer_payments"),
        F.sum(log_amount).alias("customer_log_sizes"),
    )
    return with_referenced_debt(
        lookup(amounts_df, customer_stats_df, "customer_id"), debts_df
    )


def _build_histograms(binned_df: DataFrame, signals: list[str]) -> dict[str, Counter]:
    histograms = {signal: Counter() for signal in signals}
    counts_df = (
        binned_df.unpivot([], signals, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    for signal, bin_id, payment_count in counts_df.collect():
        histograms[signal][bin_id] = payment_count
    return histograms


def _rarity_score(signal: str, histogram: Counter) -> Column:
    """Return the inverse of the fraction of payments whose bin for this signal is no more frequent than the row's."""

    def bin_rarity(bin_count: int) -> float:
        return (
            histogram.total()
            / sum(count for count in histogram.values() if count <= bin_count)
            if bin_count
            else 1.0
        )

    rarity_by_bin = double_array(bin_rarity(histogram[bin_id]) for bin_id in _BINS)
    return F.coalesce(F.get(rarity_by_bin, F.col(signal) - _BINS[0]), F.lit(1.0))


def score_payments(
    payments_df: DataFrame, debts_df: DataFrame, review_one_in: int = REVIEW_ONE_IN
) -> DataFrame:
    """Add `anomaly_score`, `main_reason` and the review indicator `flagged` to each payment.

    The score is the base-10 logarithm of the combined rarity: 0 is entirely normal, 3 is one in a thousand.
    """
    signals = _signal_bins()
    binned_df = checkpoint(
        _with_payment_context(payments_df, debts_df)
        .withColumns(signals)
        .select(*payments_df.columns, *signals)
    )
    rarities = [
        _rarity_score(*entry)
        for entry in _build_histograms(binned_df, list(signals)).items()
    ]

    rarity_array = F.array(*rarities)
    combined_rarity = 1 + sum(rarity - 1 for rarity in rarities)
    rarest_signal = F.element_at(
        F.lit(list(signals)),
        F.array_position(rarity_array, F.array_max(rarity_array)).cast("int"),
    )
    return binned_df.select(
        *payments_df.columns,
        F.log10(combined_rarity).alias("anomaly_score"),
        F.when(combined_rarity > 1, rarest_signal).alias("main_reason"),
        (combined_rarity >= review_one_in).alias("flagged"),
    )


def payment_anomaly_scores(
    spark: SparkSession, source: str, review_one_in: int = REVIEW_ONE_IN
) -> DataFrame:
    """Learn normal payment behaviour, and flag anomalous amounts, timing and reversals for review."""
    tables = open_portfolio(spark, source)
    return score_payments(tables.pagos, tables.deuda, review_one_in)
