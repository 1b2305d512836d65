"""Versioned Parquet tables with incremental, exactly-once batch updates.

Plain Parquet cannot be updated in place, so each batch writes new directories followed by a commit marker:

    <root>/<table>/00000009-00000009    rows inserted or updated by batch 9
    <root>/<table>/00000000-00000007    compacted rows of batches 0 to 7
    <root>/_names/<name>/00000009       attempt marker: the batch named <name> was attempted as version 9
    <root>/_batches/00000009/<name>     commit marker: that attempt completed

Compaction is tiered: every eight directories in a tier are merged into one in the next. Read amplification, write
amplification and marker lookups therefore all grow only logarithmically with the number of batches.

Readers ignore uncommitted directories, and the next attempt overwrites them. This module never deletes data; directories
superseded by compaction are left to the storage retention policy. A store supports only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.operators.combine import MAX_BROADCAST_ROWS, broadcast_if_small, lookup
from dunlake.sources import storage
from dunlake.sources.parquet import overwrite_table

_BUCKET, _BUCKETS = "_bucket", 1024


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a `VersionedStore`.

    Attributes:
        keys: Upsert keys. A batch's rows replace all earlier rows with the same keys. If empty, the table is append-only.
        bucketed_by: Files are sorted by a hash of this column, so a `KeySelection` can skip most of each file.
    """

    name: str
    keys: tuple[str, ...] = ()
    bucketed_by: str | None = None


class KeySelection:
    """A filter on a table's bucketing column, built from a single-column DataFrame of the values to keep."""

    def __init__(self, keys_df: DataFrame) -> None:
        (self._column,) = keys_df.columns
        self._sizes = dict(keys_df.groupBy(_bucket_id(self._column)).count().collect())
        can_broadcast = sum(self._sizes.values()) <= MAX_BROADCAST_ROWS
        self._values = (
            F.broadcast(keys_df)
            if can_broadcast
            else broadcast_if_small(keys_df.distinct())
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        # When most buckets are selected, the filter skips too few Parquet pages to be worth its cost.
        if len(self._sizes) <= _BUCKETS // 2:
            df = df.filter(
                f"{_BUCKET} IN ({', '.join(map(str, self._sizes)) or 'NULL'})"
            )
        return df.join(self._values, self._column, "semi")


class VersionedStore:
    """Tables versioned together under one root. Each batch writes every table once and then commits."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8) -> None:
        """Open the store at `root`. `compact_every` must not change during the store's lifetime."""
        self._spark = spark
        self._root = root.rstrip("/")
        self._compact_every = compact_every
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        self._version = bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._is_committed(version),
        )

    def __contains__(self, batch: str) -> bool:
        attempts = storage.list_folder(
            self._spark, f"{self._root}/_names/{_encode_file_name(batch)}"
        )
        return any(
            storage.exists(self._spark, self._commit_marker(int(attempt.name), batch))
            for attempt in attempts
        )

    @property
    def is_empty(self) -> bool:
        return not self._version

    def read(
        self, table: StoredTable, selection: KeySelection | None = None
    ) -> DataFrame:
        """Read the table's latest committed snapshot. If given, `selection` filters rows before any shuffle."""
        if self.is_empty:
            raise FileNotFoundError(
                f"No batch has written {table.name} under {self._root}"
            )
        return self._combine(table, self._spans(self._version), selection).drop(_BUCKET)

    def upsert(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Write the current batch's rows to a table and return them as read back from storage."""
        current_span = range(self._version, self._version + 1)
        written_df = self._write(table, current_span, df)
        compacted_span = self._spans(current_span.stop)[-1]
        if compacted_span != current_span:
            previous_spans = [
                span
                for span in self._spans(current_span.start)
                if span.start in compacted_span
            ]
            self._write(
                table,
                compacted_span,
                self._combine(table, [*previous_spans, current_span]),
            )
        return written_df

    def commit(self, batch: str) -> None:
        """Commit all pending writes under the given batch name."""
        if batch in self:
            raise ValueError(f"Batch {batch!r} is already part of {self._root}")
        storage.create_marker(
            self._spark,
            f"{self._root}/_names/{_encode_file_name(batch)}/{self._version:08}",
        )
        storage.create_marker(self._spark, self._commit_marker(self._version, batch))
        self._version += 1

    def _is_committed(self, version: int) -> bool:
        return bool(
            storage.list_folder(self._spark, f"{self._root}/_batches/{version:08}")
        )

    def _commit_marker(self, version: int, batch: str) -> str:
        return f"{self._root}/_batches/{version:08}/{_encode_file_name(batch)}"

    def _spans(self, num_batches: int) -> list[range]:
        """Return the fewest version ranges (one per directory) covering the first `num_batches` batches, oldest first."""
        if not num_batches:
            return []
        size = 1
        while num_batches % (size * self._compact_every) == 0:
            size *= self._compact_every
        return [
            *self._spans(num_batches - size),
            range(num_batches - size, num_batches),
        ]

    def _folder(self, table: StoredTable, span: range) -> str:
        return f"{self._root}/{table.name}/{span[0]:08}-{span[-1]:08}"

    def _write(self, table: StoredTable, span: range, df: DataFrame) -> DataFrame:
        if table.bucketed_by:
            df = df.withColumn(
                _BUCKET, _bucket_id(table.bucketed_by)
            ).sortWithinPartitions(_BUCKET)
        return overwrite_table(df, self._folder(table, span)).drop(_BUCKET)

    def _combine(
        self,
        table: StoredTable,
        spans: list[range],
        selection: KeySelection | None = None,
    ) -> DataFrame:
        base_path, *change_paths = (
            storage.escape_glob(self._folder(table, span)) for span in spans
        )
        apply_selection = selection.narrow if selection else lambda df: df
        base_df = apply_selection(self._spark.read.parquet(base_path))
        if not change_paths:
            return base_df
        changes_df = self._spark.read.schema(base_df.schema).parquet(*change_paths)
        if not table.keys:
            return base_df.unionByName(apply_selection(changes_df))

        version = F.regexp_extract("_metadata.file_path", r"-(\d+)/[^/]*\z", 1).cast(
            "int"
        )
        changes_df = apply_selection(changes_df.withColumn("_version", version))
        latest_versions_df = changes_df.groupBy(*table.keys).agg(
            F.max("_version").alias("_version")
        )
        if len(change_paths) > 1:
            changes_df = lookup(
                changes_df, latest_versions_df, [*table.keys, "_version"], "semi"
            )
        return lookup(base_df, latest_versions_df, table.keys, "anti").unionByName(
            changes_df.drop("_version")
        )


def _bucket_id(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_BUCKETS)).cast("int")


def _encode_file_name(batch: str) -> str:
    """Encode any batch name, including an empty string or `..`, as a safe file name."""
    return f"={quote(batch, safe='')}"
