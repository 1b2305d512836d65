"""Match payments to promises to pay in either arrival order, so debt collectors see each match right away.

There is no lateness threshold, so every row must be retained. Rows are stored as Parquet and joined in bulk per
micro-batch, because a stream-stream join would cost several state store reads and writes for every salted replica.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.money import to_cents
from dunlake.operators.combine import union_by_name
from dunlake.reports.payments.promises import PROMISE_WINDOW_DAYS
from dunlake.sources.versioned import KeySelection, StoredTable, VersionedStore
from dunlake.streaming.hot_keys import join_streams_salted
from dunlake.streaming.sinks import AVAILABLE_NOW, StreamOptions, append_batch_results
from dunlake.tables import PAGOS, PROMESAS

# Number of salts for a hot debt key. Its payments are distributed across them and its promises are replicated to each.
PAYMENT_SALTS = 8

_ARRIVALS = StoredTable("arrivals", bucketed_by="day")


def match_payments_to_promises(
    promesas: DataFrame, pagos: DataFrame, window_days: int = PROMISE_WINDOW_DAYS
) -> DataFrame:
    """Join each promise to every positive payment for the same customer and debt within the promise window.

    Supports streaming and static DataFrames. The join key includes a date bin, so a row is compared only with
    stored rows in the same bin rather than the debt's full history. A window overlaps at most two bins.
    """

    def to_date_bin(date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / (window_days + 1))

    start_date = F.col("fecha_promesa")
    payment_date = F.col("fecha_pago")
    end_date = F.date_add(start_date, window_days)
    has_debt_id = F.col("debt_id").isNotNull()
    promises_df = promesas.filter(has_debt_id).withColumn(
        "block", F.explode(F.sequence(to_date_bin(start_date), to_date_bin(end_date)))
    )
    payments_df = pagos.filter(
        has_debt_id & payment_date.isNotNull() & (to_cents("monto_pago") > 0)
    )
    join_keys = ["customer_id", "debt_id", "block"]
    return (
        join_streams_salted(
            payments_df.withColumn("block", to_date_bin(payment_date)),
            promises_df,
            join_keys,
            PAYMENT_SALTS,
        )
        .filter(payment_date.between(start_date, end_date))
        .select(
            "promesa_id",
            "payment_id",
            "customer_id",
            start_date,
            payment_date,
            "monto_prometido",
            "monto_pago",
        )
    )


def _match_arrivals(
    promise_source_df: DataFrame, payment_source_df: DataFrame
) -> DataFrame:
    promesas = promise_source_df.dropna(subset=PROMESAS.date).select(PROMESAS.columns)
    return match_payments_to_promises(
        promesas, payment_source_df.dropna(subset=PAGOS.date).select(PAGOS.columns)
    )


def _find_new_matches(store: VersionedStore, batch: DataFrame) -> DataFrame:
    """Store a batch and return its new matches. Only earlier rows within one promise window of its dates are joined."""
    new_df = store.upsert(_ARRIVALS, batch)
    if store.is_empty:
        return _match_arrivals(new_df, new_df)
    day_offsets = F.explode(
        F.sequence(F.lit(-PROMISE_WINDOW_DAYS), F.lit(PROMISE_WINDOW_DAYS))
    )
    dates_df = (
        new_df.select("day")
        .distinct()
        .withColumn("shift", day_offsets)
        .select(F.date_add("day", "shift").alias("day"))
    )
    history_df = store.read(_ARRIVALS, KeySelection(dates_df))
    return union_by_name(
        _match_arrivals(new_df, union_by_name(history_df, new_df)),
        _match_arrivals(history_df, new_df),
    )


def start_promise_matches(
    promesas: DataFrame,
    pagos: DataFrame,
    target: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append matches between the Silver promise and payment streams to the Parquet table at `target`."""
    events_df = union_by_name(
        promesas.select(PROMESAS.columns), pagos.select(PAGOS.columns)
    )
    dated_events_df = events_df.withColumn("day", F.coalesce(PROMESAS.date, PAGOS.date))
    return append_batch_results(
        dated_events_df.dropna(subset=["day", "debt_id"]),
        target,
        _find_new_matches,
        options,
    )
