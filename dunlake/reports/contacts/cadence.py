"""Contact cadence per customer: contact episodes and outcome transitions.

Undated contacts are ignored. To avoid sending all rows of a skewed customer to one task, episodes are computed
from aggregates by day and channel. Transitions need every contact in order, so they use range partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlake.operators.ordering import MAX_GROUP_ROWS, Windows, apply_skew_aware_windows
from dunlake.sources.portfolio import open_portfolio

_CONTACT_ORDER = ("fecha_gestion", "gestion_id", "resultado")


def _filter_dated_contacts(gestiones: DataFrame) -> DataFrame:
    return gestiones.filter(F.col("fecha_gestion").isNotNull())


def group_into_episodes(gestiones: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each customer's contacts into one row per episode, splitting on gaps over `max_gap_days`."""
    contact_date = F.col("fecha_gestion")
    customer_window = Window.partitionBy("customer_id").orderBy(contact_date)
    is_episode_start = F.coalesce(
        F.datediff(contact_date, F.lag(contact_date).over(customer_window))
        > max_gap_days,
        F.lit(True),
    )
    return (
        _filter_dated_contacts(gestiones)
        .groupBy("customer_id", contact_date, "canal")
        .agg(
            F.count("*").alias("contacts"),
            F.max(F.struct(contact_date, "gestion_id", "resultado")).alias("latest"),
        )
        .withColumn("opens_episode", is_episode_start)
        .withColumn(
            "episode_no", F.count_if("opens_episode").over(customer_window).cast("int")
        )
        .groupBy("customer_id", "episode_no")
        .agg(
            F.min(contact_date).alias("start_date"),
            F.max(contact_date).alias("end_date"),
            F.sum("contacts").alias("num_gestiones"),
            F.count_distinct("canal").alias("num_canales"),
            F.max("latest")["resultado"].alias("last_resultado"),
        )
    )


def contact_episodes(
    spark: SparkSession, source: str, max_gap_days: int = 14
) -> DataFrame:
    """Report each customer's contact episodes with their date range and last outcome."""
    return group_into_episodes(open_portfolio(spark, source).gestiones, max_gap_days)


def _with_previous_contact(contacts: DataFrame, windows: Windows) -> DataFrame:
    return windows.with_previous(
        contacts.distinct(), ["customer_id"], _CONTACT_ORDER, "previous"
    )


def compute_outcome_transitions(
    gestiones: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the frequency and mean gap in days of outcome transitions between a customer's consecutive contacts."""
    contacts = _filter_dated_contacts(gestiones).select("customer_id", *_CONTACT_ORDER)
    total_outgoing = F.sum("num_transitions").over(Window.partitionBy("from_resultado"))
    return (
        apply_skew_aware_windows(
            contacts, "customer_id", _with_previous_contact, max_group_rows
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.resultado").alias("from_resultado"),
            F.col("resultado").alias("to_resultado"),
        )
        .agg(
            F.count("*").alias("num_transitions"),
            F.avg(F.datediff("fecha_gestion", "previous.fecha_gestion")).alias(
                "mean_gap_days"
            ),
        )
        .withColumn("transition_share", F.col("num_transitions") / total_outgoing)
        .select(
            "from_resultado",
            "to_resultado",
            "num_transitions",
            "transition_share",
            "mean_gap_days",
        )
    )


def contact_outcome_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Report contact outcome transitions and their timing to guide follow-up attempts."""
    return compute_outcome_transitions(open_portfolio(spark, source).gestiones)
