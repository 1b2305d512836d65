"""Streaming versions of the two Silver ingestion paths: cleaning and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dunlake.operators.cleaning import clean_to_silver
from dunlake.sources.versioned import StoredTable, VersionedStore
from dunlake.streaming.hot_keys import IS_NEW_COLUMN, track_keys
from dunlake.streaming.sinks import (
    AVAILABLE_NOW,
    StreamOptions,
    append_to_table,
    update_store,
)
from dunlake.tables import TableSpec

DISTINCT_ROWS = StoredTable("distinct_rows")


def start_cleaning(
    raw_df: DataFrame,
    table: TableSpec,
    target: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean a stream of raw rows and append it to the Silver Parquet table at `target`. Duplicates are preserved."""
    return append_to_table(clean_to_silver(raw_df, table), target, options)


def start_deduplication(
    raw_df: DataFrame, target: str, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each distinct row of a stream once, regardless of how late its duplicates arrive."""

    def append_new_rows(store: VersionedStore, batch_df: DataFrame) -> None:
        store.upsert(DISTINCT_ROWS, batch_df.filter(IS_NEW_COLUMN).drop(IS_NEW_COLUMN))

    return update_store(
        track_keys(raw_df, raw_df.columns), target, append_new_rows, options
    )
