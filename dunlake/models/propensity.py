"""Predict each customer's probability of paying in the next quarter."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.models import regression
from dunlake.models.history import (
    customer_features,
    customer_history,
    snapshot_days,
    snapshot_weight,
)
from dunlake.periods import PERIOD_START, TRAINING_CUTOFF
from dunlake.sources.portfolio import Portfolio, open_portfolio
from dunlake.sources.scratch import checkpoint


def score_propensity(
    tables: Portfolio, start: date, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Return each known customer's propensity `score` and `paid` label for the quarter after `cutoff`."""
    snapshot_dates = snapshot_days(cutoff, start)
    features = customer_features()
    history = customer_history(
        snapshot_dates,
        tables.deuda,
        tables.pagos,
        tables.gestiones,
        tables.promesas,
        tables.clientes,
    )
    examples = checkpoint(history)

    label = F.coalesce("pays_in_horizon", F.lit(False))
    training_df = examples.filter(F.col("snapshot") < cutoff)
    train = partial(
        regression.fit, training_df, features, label, weight=snapshot_weight(cutoff)
    )
    model = regression.load_or_train_model(examples.sparkSession, model_path, train)
    scoring_df = examples.filter(F.col("snapshot") == cutoff)
    return scoring_df.select(
        "customer_id", model.predict(features).alias("score"), label.alias("paid")
    )


def payment_propensity_scores(
    spark: SparkSession,
    source: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
    start: date = PERIOD_START,
) -> DataFrame:
    """Train on all quarters since `start` and score each customer's probability of paying in the next one."""
    return score_propensity(open_portfolio(spark, source), start, cutoff, model_path)
