"""Impact of contacts on payments: attribution, channel effectiveness and the collection funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import or_zero, safe_divide, to_cents
from dunlake.operators.combine import join_nearest_day, union_by_name
from dunlake.sources.portfolio import open_portfolio


def attribute_payments(
    pagos: DataFrame, gestiones: DataFrame, lookback_days: int
) -> DataFrame:
    """As-of join each payment to the customer's latest contact on that day or up to `lookback_days` earlier.

    Ties between same-day contacts are broken by the greatest `gestion_id`, then channel, then outcome.
    """
    latest_daily_contacts = (
        gestiones.filter(F.col("fecha_gestion").isNotNull())
        .groupBy("customer_id", "fecha_gestion")
        .agg(F.max(F.struct("gestion_id", "canal", "resultado")).alias("contact"))
    )
    return join_nearest_day(
        pagos,
        latest_daily_contacts,
        keys=["customer_id"],
        day="fecha_pago",
        event_day="fecha_gestion",
        direction="before",
        within_days=lookback_days,
    ).select(
        "payment_id",
        "customer_id",
        "monto_pago",
        "fecha_pago",
        "contact.*",
        "fecha_gestion",
        F.datediff("fecha_pago", "fecha_gestion").alias("days_since_contact"),
    )


def payment_contact_attribution(
    spark: SparkSession, source: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute each payment to the latest preceding collection contact (last-touch attribution)."""
    tables = open_portfolio(spark, source)
    return attribute_payments(tables.pagos, tables.gestiones, lookback_days)


def with_payment_delay(
    gestiones: DataFrame, pagos: DataFrame, within_days: int
) -> DataFrame:
    """Return dated contacts with `delay_days` to the customer's next positive payment; null if none in `within_days`."""
    positive_payments = pagos.filter(
        (to_cents("monto_pago") > 0) & F.col("fecha_pago").isNotNull()
    )
    joined = join_nearest_day(
        gestiones.filter(F.col("fecha_gestion").isNotNull()),
        positive_payments.select("customer_id", "fecha_pago").distinct(),
        keys=["customer_id"],
        day="fecha_gestion",
        event_day="fecha_pago",
        direction="after",
        within_days=within_days,
    )
    return joined.withColumn(
        "delay_days", F.datediff("fecha_pago", "fecha_gestion")
    ).drop("fecha_pago")


def channel_effectiveness(
    spark: SparkSession, source: str, within_days: int = 7
) -> DataFrame:
    """Compare channels and outcomes by contact-to-payment conversion rate and mean days to payment."""
    tables = open_portfolio(spark, source)
    return (
        with_payment_delay(tables.gestiones, tables.pagos, within_days)
        .groupBy("canal", "resultado")
        .agg(
            F.count("*").alias("num_gestiones"),
            F.count_distinct("customer_id").alias("num_clientes"),
            F.count("delay_days").alias("num_followed"),
            (F.count("delay_days") / F.count("*")).alias("follow_rate"),
            F.avg("delay_days").alias("mean_delay_days"),
        )
    )


def compute_monthly_funnel(
    gestiones: DataFrame, promesas: DataFrame, pagos: DataFrame
) -> DataFrame:
    """Count the customers who were contacted, then promised to pay, then paid, within each calendar month.

    Each customer-month has one bitmask per stage, marking the days on which that stage occurred. The masks are
    combined map-side with bitwise OR, so the funnel needs neither a join nor a window.
    """
    stages = {
        "contacts": (gestiones, "fecha_gestion"),
        "promises": (promesas, "fecha_promesa"),
        "payments": (pagos.filter(to_cents("monto_pago") > 0), "fecha_pago"),
    }
    events = [
        df.select(
            "customer_id",
            F.trunc(date_col, "month").alias("month_start"),
            _day_bit(date_col).alias(stage),
        )
        for stage, (df, date_col) in stages.items()
    ]
    customer_months = union_by_name(*events).groupBy("customer_id", "month_start")
    stage_masks = customer_months.agg(
        *[or_zero(F.bit_or(stage)).alias(stage) for stage in stages]
    )

    promise_mask = _mask_days_from_first(F.col("contacts"), F.col("promises"))
    payment_mask = _mask_days_from_first(promise_mask, F.col("payments"))
    return (
        stage_masks.filter(F.col("contacts") != 0)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("contacted"),
            F.count_if(promise_mask != 0).alias("promised"),
            F.count_if(payment_mask != 0).alias("paid"),
        )
        .withColumns(
            {
                "promise_rate": safe_divide("promised", "contacted"),
                "pay_rate": safe_divide("paid", "promised"),
            }
        )
    )


def _day_bit(date_col: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(date_col))


def _mask_days_from_first(previous_mask: Column, day_mask: Column) -> Column:
    """Keep the days in `day_mask` that are on or after the first day in `previous_mask`.

    `x | -x` sets every bit from the lowest set bit of `x` upward.
    """
    return day_mask.bitwiseAND(previous_mask.bitwiseOR(-previous_mask))


def collection_funnel_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly customer funnel from contact to promise to payment."""
    tables = open_portfolio(spark, source)
    return compute_monthly_funnel(tables.gestiones, tables.promesas, tables.pagos)
