"""Match reversals to their original payments, since the extract has no key linking them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import to_cents
from dunlake.operators.combine import join_nearest_day, lookup
from dunlake.sources.portfolio import open_portfolio


def match_reversals(pagos: DataFrame, lookback_days: int) -> DataFrame:
    """Return each distinct negative payment row with its most likely original payment and an `outcome`.

    The original is the latest payment with the same customer, debt and amount on the reversal date or up to
    `lookback_days` earlier, with ties broken by highest id. The join on `debt_id` is null-safe. The first reversal
    of a payment is `matched`, later ones are `already_reversed`, and reversals with no original are `unmatched`.
    """
    cents = to_cents("monto_pago")
    join_keys = ["customer_id", "debt_id", "cents"]
    reversals = pagos.filter(cents < 0).distinct().withColumn("cents", -cents)
    payments = pagos.filter((cents > 0) & F.col("fecha_pago").isNotNull()).withColumn(
        "cents", cents
    )
    originals = (
        lookup(payments, reversals.select(*join_keys).distinct(), join_keys, "semi")
        .groupBy(*join_keys, F.col("fecha_pago").alias("original_fecha_pago"))
        .agg(F.max("payment_id").alias("original_payment_id"))
    )
    joined_df = join_nearest_day(
        reversals,
        originals,
        keys=join_keys,
        day="fecha_pago",
        event_day="original_fecha_pago",
        direction="before",
        within_days=lookback_days,
    )

    original_keys = [*join_keys, "original_payment_id"]
    reversal_sort_key = F.struct("fecha_pago", "payment_id")
    first_reversals = joined_df.groupBy(*original_keys).agg(
        F.min(reversal_sort_key).alias("first_claim")
    )
    outcome = F.when(F.col("original_payment_id").isNull(), "unmatched").when(
        reversal_sort_key == F.col("first_claim"), "matched"
    )
    return lookup(joined_df, first_reversals, original_keys).select(
        *pagos.columns,
        "original_payment_id",
        "original_fecha_pago",
        F.datediff("fecha_pago", "original_fecha_pago").alias("days_to_reversal"),
        outcome.otherwise("already_reversed").alias("outcome"),
    )


def payment_reversal_matches(
    spark: SparkSession, source: str, lookback_days: int = 90
) -> DataFrame:
    """Match each reversal to its original payment, flagging duplicate refunds and unmatched reversals."""
    return match_reversals(open_portfolio(spark, source).pagos, lookback_days)
