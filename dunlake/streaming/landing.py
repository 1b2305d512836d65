"""Streaming file sources for landing directories."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from dunlake.sources import storage
from dunlake.sources.portfolio import Portfolio
from dunlake.sources.typed_csv import load_typed_csv
from dunlake.tables import TableSpec

FileFormat = Literal["csv", "parquet"]

MAX_FILES_PER_BATCH = 10_000


class LandingZone(Portfolio):
    """A portfolio that streams each table from the files in `<root>/<table>` and its subdirectories.

    CSV is parsed exactly as in a batch refresh. A backlog is processed in micro-batches of up to `max_files_per_batch` files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: FileFormat = "csv",
        max_files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._file_format = file_format
        self._max_files_per_batch = max_files_per_batch

    def raw(self, table: TableSpec) -> DataFrame:
        table_path = f"{self._root}/{table.name}"
        storage.require_paths(self._spark, table_path)
        reader = self._spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self._max_files_per_batch
        )
        if self._file_format == "parquet":
            return reader.schema(table.schema).parquet(storage.escape_glob(table_path))
        return load_typed_csv(reader, table_path, table)
