"""Forecast daily payment counts and collected amounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, or_zero, safe_divide, to_cents
from dunlake.models import regression
from dunlake.models.history import recency_decay
from dunlake.periods import CUTOFF
from dunlake.reports.payments.cash import deduplicate_calendar
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.scratch import checkpoint

FORECAST_DAYS = 28
HALF_LIFE_DAYS = 120

# Sentinel value that the source systems use for an unknown date.
UNKNOWN_DATE = date(1900, 1, 1)


def _calendar_features() -> dict[str, Column]:
    day = F.col("fecha")
    return {
        **{f"weekday_{weekday}": F.weekday(day) == weekday for weekday in range(7)},
        "payday": (F.dayofmonth(day) == 15) | (day == F.last_day(day)),
        "holiday": F.col("es_habil").eqNullSafe(False) & (F.weekday(day) < 5),
    }


def daily_series(
    payments_df: DataFrame, calendar_df: DataFrame, origin: date, end_date: date
) -> DataFrame:
    """Return the daily count and sum of positive payments through `end_date`, filling gaps with zeros.

    The series starts at the first payment date or at `origin`, whichever is earlier.
    """
    daily_totals_df = checkpoint(
        payments_df.select(
            F.col("fecha_pago").alias("fecha"), to_cents("monto_pago").alias("cents")
        )
        .filter((F.col("cents") > 0) & (F.col("fecha") > UNKNOWN_DATE))
        .groupBy("fecha")
        .agg(F.count("*").alias("payments"), F.sum("cents").alias("cents"))
    )
    start_date = F.least(F.min("fecha"), F.lit(origin))
    return (
        daily_totals_df.agg(F.sequence(start_date, F.lit(end_date)).alias("days"))
        .select(F.explode("days").alias("fecha"))
        .join(daily_totals_df, "fecha", "left")
        .join(deduplicate_calendar(calendar_df), "fecha", "left")
        .select(
            "fecha",
            "es_habil",
            or_zero("payments").alias("actual_pagos"),
            from_cents(or_zero("cents")).alias("actual_amount"),
        )
    )


def forecast_collections(
    payments_df: DataFrame, calendar_df: DataFrame, origin: date, days: int
) -> DataFrame:
    """Forecast the `days` after `origin` from the full history up to that date, and return actuals alongside.

    Payment counts come from a recency-weighted Poisson regression on weekday, payday and holiday features. The
    amount is the predicted count times the median of the daily mean payment, which is far more stable than daily
    totals. Outlier days, such as those with heavily duplicated rows, get less weight the more extreme they are.
    """
    features = _calendar_features()
    day = F.col("fecha")
    payment_count = F.col("actual_pagos")
    series_df = checkpoint(
        daily_series(payments_df, calendar_df, origin, origin + timedelta(days=days))
    )

    train_df = series_df.filter(day <= origin)
    baseline_stats = or_zero(F.percentile(payment_count, 0.98)), or_zero(
        F.median(safe_divide("actual_amount", payment_count))
    )
    p98_count, mean_payment = (
        train_df.filter(payment_count > 0).agg(*baseline_stats).first()
    )
    outlier_weight = (
        F.least(F.lit(1.0), safe_divide(F.lit(2 * p98_count), payment_count)) ** 2
    )
    weight = (
        recency_decay(F.datediff(F.lit(origin), day), HALF_LIFE_DAYS) * outlier_weight
    )
    model = regression.fit(
        train_df, features, payment_count, "poisson", weight, ridge=0.1
    )
    predicted_count = model.predict(features)
    return series_df.filter(day > origin).select(
        "fecha",
        predicted_count.alias("forecast_pagos"),
        (predicted_count * mean_payment).alias("forecast_amount"),
        "actual_pagos",
        "actual_amount",
    )


def daily_collections_forecast(
    spark: SparkSession,
    source: str,
    origin: date = CUTOFF - timedelta(days=FORECAST_DAYS),
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily payment counts and amounts, four weeks ahead by default, and compare them with actuals."""
    tables = open_portfolio(spark, source)
    return forecast_collections(tables.pagos, tables.calendario, origin, days)
