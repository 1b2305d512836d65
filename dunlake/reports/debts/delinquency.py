"""Month-over-month delinquency state transitions and settlement forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.functions.money import from_cents, or_zero, safe_divide, total
from dunlake.periods import CUTOFF, PERIOD_START, month_end, month_ends
from dunlake.reports.debts.exposure import overdue_bucket, overdue_labels
from dunlake.reports.debts.ledger import consolidate_debts, with_cumulative_payments
from dunlake.sources.portfolio import open_portfolio

STATE_LIMITS = (30, 60, 90)
STATES = [*overdue_labels(STATE_LIMITS), "settled"]
_SETTLED_INDEX = STATES.index("settled")


def _state_name(state_col: str) -> Column:
    return F.get(F.lit(STATES), state_col)


def _count_transitions(
    deuda: DataFrame, pagos: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Count dated debts and sum their balances by `step` (an index into `snapshot_dates`), state and next state.

    States are indices into `STATES`; `to_state` is null for the last step. Debts are exploded into steps
    within the aggregating task, so only a few hundred partial aggregates are shuffled.
    """
    date_array = F.lit(list(snapshot_dates))
    step = F.col("step")

    def get_balance(index: Column) -> Column:
        return F.col("owed_cents") - F.get("paid_by", index)

    def get_state(index: Column) -> Column:
        bucket = overdue_bucket(
            F.datediff(F.get(date_array, index), "fecha_vencimiento"), STATE_LIMITS
        )
        return F.when(get_balance(index) <= 0, _SETTLED_INDEX).otherwise(bucket)

    debts = consolidate_debts(deuda).filter(F.col("fecha_vencimiento").isNotNull())
    return (
        with_cumulative_payments(debts, pagos, snapshot_dates)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(len(snapshot_dates) - 1)))
        )
        .groupBy(
            "step",
            get_state(step).alias("from_state"),
            get_state(step + 1).alias("to_state"),
        )
        .agg(F.count("*").alias("num_deudas"), F.sum(get_balance(step)).alias("cents"))
    )


def compute_roll_rates(
    deuda: DataFrame, pagos: DataFrame, start: date, cutoff: date
) -> DataFrame:
    """Compute each observed transition's monthly debt count, opening balance and roll rate from `start` to `cutoff`."""
    snapshot_dates = month_ends(month_end(start, -1), cutoff)
    from_state_total = F.sum("num_deudas").over(
        Window.partitionBy("step", "from_state")
    )
    return (
        _count_transitions(deuda, pagos, snapshot_dates)
        .filter(F.col("step") < len(snapshot_dates) - 1)
        .select(
            F.lit(snapshot_dates)[F.col("step") + 1].alias("month_end"),
            _state_name("from_state").alias("from_state"),
            _state_name("to_state").alias("to_state"),
            "num_deudas",
            from_cents("cents").alias("opening_saldo"),
            (F.col("num_deudas") / from_state_total).alias("roll_rate"),
        )
    )


def delinquency_roll_rates(
    spark: SparkSession, source: str, start: date = PERIOD_START, cutoff: date = CUTOFF
) -> DataFrame:
    """Report monthly roll rates between delinquency states, with debt counts and balances."""
    tables = open_portfolio(spark, source)
    return compute_roll_rates(tables.deuda, tables.pagos, start, cutoff)


def forecast_settlement(
    deuda: DataFrame, pagos: DataFrame, start: date, cutoff: date, months: int
) -> DataFrame:
    """Forecast the settlement probability 1 to `months` months ahead for each open state at the end of the period.

    The period's transitions are pooled into a Markov chain in which `settled` and any state with no observed
    transitions are absorbing. The chain has six states, so its transition matrix fits in one row.
    """
    snapshot_dates = month_ends(month_end(start, -1), cutoff)
    num_debts = F.col("num_deudas")
    to_state = F.col("to_state")
    num_transitions = F.sum(F.when(to_state.isNotNull(), num_debts))
    transition_probs = [
        or_zero(
            safe_divide(total(F.when(to_state == state, num_debts)), num_transitions)
        )
        for state in range(len(STATES))
    ]
    state_stats = (
        _count_transitions(deuda, pagos, snapshot_dates)
        .groupBy("from_state")
        .agg(
            F.array(*transition_probs).alias("chances"),
            total(F.when(to_state.isNull(), num_debts)).alias("num_deudas"),
            from_cents(total(F.when(to_state.isNull(), F.col("cents")))).alias("saldo"),
        )
    )
    states_with_matrix = state_stats.agg(
        F.map_from_entries(F.collect_list(F.struct("from_state", "chances"))).alias(
            "chain"
        ),
        F.collect_list(F.struct("from_state", "num_deudas", "saldo")).alias("holdings"),
    ).select("chain", F.inline("holdings"))

    prob_settled = _settlement_probabilities(F.col("chain"), F.col("months_ahead"))[
        F.col("from_state")
    ]
    return (
        states_with_matrix.filter(
            (F.col("from_state") != _SETTLED_INDEX) & (num_debts > 0)
        )
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .select(
            _state_name("from_state").alias("state"),
            "months_ahead",
            "num_deudas",
            "saldo",
            F.least(prob_settled, F.lit(1.0)).alias("prob_settled"),
        )
        .withColumn("expected_settled", F.col("saldo") * F.col("prob_settled"))
    )


def _settlement_probabilities(transition_matrix: Column, num_steps: Column) -> Column:
    """Return each state's probability of reaching `settled` within `num_steps` transitions."""
    states = F.sequence(F.lit(0), F.lit(len(STATES) - 1))

    def advance_step(settled_probs: Column, _: Column) -> Column:
        def compute_settled_prob(state: Column) -> Column:
            terms = F.zip_with(
                transition_matrix[state],
                settled_probs,
                lambda weight, prob: weight * prob,
            )
            dot_product = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return F.when(state == _SETTLED_INDEX, 1.0).otherwise(or_zero(dot_product))

        return F.transform(states, compute_settled_prob)

    initial_probs = F.transform(
        states, lambda state: (state == _SETTLED_INDEX).cast("double")
    )
    return F.aggregate(F.sequence(F.lit(1), num_steps), initial_probs, advance_step)


def delinquency_settlement_outlook(
    spark: SparkSession,
    source: str,
    start: date = PERIOD_START,
    cutoff: date = CUTOFF,
    months: int = 24,
) -> DataFrame:
    """Use roll rates to forecast how much of the current open balance will be settled by each future month."""
    tables = open_portfolio(spark, source)
    return forecast_settlement(tables.deuda, tables.pagos, start, cutoff, months)
