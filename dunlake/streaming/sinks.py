"""Streaming table sinks with exactly-once semantics across restarts and failures.

A job's checkpoint and state are stored inside its target directory, so they stay in sync with the output. Restarting
with the same target resumes the job, while a new target starts from scratch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dunlake.sources import storage
from dunlake.sources.versioned import VersionedStore

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition of a stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Queries that start concurrently must not read or restore each other's session settings.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming query.

    Attributes:
        interval: The trigger interval. If None, the job processes the available data and then stops.
        state_partitions: The number of state partitions, fixed on the first run for a target. Defaults to the
            session's shuffle partitions.
    """

    interval: timedelta | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def append_to_table(
    df: DataFrame, target: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to the Parquet table at `target`. Spark's file sink hides uncommitted batches from readers."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", target),
        target,
        options,
    )


def update_store(
    df: DataFrame,
    target: str,
    apply_updates: Callable[[VersionedStore, DataFrame], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Call `apply_updates` on each micro-batch to write an aggregation's updated rows to the store at `target`.

    `apply_updates` must evaluate the batch exactly once. Replaying a committed batch only updates the streaming state.
    """
    store = VersionedStore(df.sparkSession, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in store:
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_updates(store, batch_df)
            store.commit(str(batch_id))

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(write_batch),
        target,
        options,
    )


def append_batch_results(
    df: DataFrame,
    target: str,
    process_batch: Callable[[VersionedStore, DataFrame], DataFrame],
    options: StreamOptions,
) -> StreamingQuery:
    """Append the result of `process_batch` for each micro-batch to the Parquet table at `target`.

    `process_batch` keeps its state in the store passed to it. Output files are written to a staging directory and
    moved into the table once the store commits the batch. A batch replayed before its commit is recomputed, and
    one replayed after its commit only moves the remaining staged files.
    """
    spark, root = df.sparkSession, target.rstrip("/")
    if storage.exists(spark, f"{root}/_spark_metadata"):
        raise ValueError(
            f"{target} was written by a file sink, whose log would hide new rows. Use a new target."
        )
    store = VersionedStore(spark, f"{root}/_state")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = f"{root}/_pending/{batch_id}"
        if str(batch_id) not in store:
            process_batch(store, batch_df).write.parquet(staging_path, mode="overwrite")
            store.commit(str(batch_id))
        for file in storage.list_folder(spark, staging_path):
            if file.name.startswith("part-"):
                storage.move(spark, file.path, f"{root}/{file.name}")

    return _start_query(
        spark, df.writeStream.foreachBatch(write_batch), target, options
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, target: str, options: StreamOptions
) -> StreamingQuery:
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{options.interval.total_seconds()} seconds"
        )
    settings = dict(_ROCKSDB_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _START_LOCK, _override_session_settings(spark, settings):
        return writer.option(
            "checkpointLocation", f"{target.rstrip('/')}/_checkpoint"
        ).start()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so the originals can be restored immediately."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
