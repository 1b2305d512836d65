"""Ingest a folder of raw CSV files into Bronze Parquet tables without cleaning."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dunlake.concurrency import map_concurrently
from dunlake.lake import Lake
from dunlake.sources import storage
from dunlake.sources.parquet import rewriting
from dunlake.sources.raw_csv import (
    CsvProfile,
    RawFile,
    find_raw_files,
    is_hidden,
    profile_csv,
    read_raw_csv,
)
from dunlake.sources.records import from_records
from dunlake.sources.scratch import Workspace
from dunlake.tables import GENERIC_TABLES

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "table_name string, outcome string, num_rows long, num_columns int, null_cells long"
)


class IngestedFile(NamedTuple):
    """One row of the ingestion manifest. `outcome` is `written` or `skipped_empty`."""

    table_name: str
    outcome: str
    num_rows: int
    num_columns: int
    null_cells: int


class _ProfiledFile(NamedTuple):
    """A fully scanned raw file, with a path that Spark can read and its data profile."""

    file: RawFile
    readable_path: str
    profile: CsvProfile


@contextmanager
def _log_ingest_errors(file: RawFile) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.error("Could not ingest %s", file.path)
        raise


def _ensure_readable_path(
    spark: SparkSession, file: RawFile, workspace: Workspace
) -> str:
    """Return a readable path. Spark ignores names starting with `_` or `.`, so such files are copied first."""
    if not is_hidden(file.table_name):
        return file.path
    temp_path = workspace.new_path()
    storage.copy(spark, file.path, temp_path)
    return temp_path


def _bronze_path(spark: SparkSession, file: RawFile, lake: Lake) -> str:
    """Return a file's Bronze path. File names are untrusted, so reject any path that would overwrite CSV input."""
    target = lake.bronze(file.table_name)
    contains_input = f"{storage.absolute_uri(spark, file.path)}/".startswith(
        f"{storage.absolute_uri(spark, target)}/"
    )
    if (
        contains_input
        or not file.table_name.strip(".")
        or target in map(lake.bronze_csv, GENERIC_TABLES)
    ):
        raise FileExistsError(
            f"Storing {file.path} would overwrite the CSV input at {target}"
        )
    return target


def ingest_raw_folder(
    spark: SparkSession,
    raw_folder: str,
    lake_root: str,
    text_columns: Sequence[str] = (),
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Ingest every `*.csv` directly in `raw_folder`, and return one manifest row per file.

    A missing folder is logged as an error and yields an empty manifest. All files are profiled before any
    is written, so an unreadable file fails the run with every table unchanged.

    `text_columns` remain strings even if they look numeric, which preserves leading zeros in national IDs.
    Line breaks in quoted fields are auto-detected. `multi_line` skips that detection, and is required for UTF-16.
    """
    lake = Lake(lake_root)
    csv_options = {"encoding": encoding, "multiLine": multi_line}
    if not storage.exists(spark, raw_folder):
        log.error("There is no raw folder at %s; nothing was ingested", raw_folder)
    target_paths = {
        file: _bronze_path(spark, file, lake)
        for file in find_raw_files(spark, raw_folder)
    }

    def profile_file(file: RawFile) -> _ProfiledFile:
        with _log_ingest_errors(file):
            path = _ensure_readable_path(spark, file, workspace)
            return _ProfiledFile(
                file,
                path,
                profile_csv(spark, path, **csv_options).with_text_columns(text_columns),
            )

    def write_bronze(profiled_file: _ProfiledFile) -> IngestedFile:
        file, path, profile = profiled_file
        if profile.num_rows:
            with _log_ingest_errors(file), rewriting(spark, target_paths[file]):
                read_raw_csv(spark, path, profile, **csv_options).write.parquet(
                    target_paths[file], mode="overwrite"
                )
            log.info("Stored %d rows of %s in Bronze", profile.num_rows, file.path)
        else:
            log.warning("Skipped %s, which has no records", file.path)
        outcome = "written" if profile.num_rows else "skipped_empty"
        return IngestedFile(
            file.table_name,
            outcome,
            profile.num_rows,
            len(profile.columns),
            profile.null_cells,
        )

    with Workspace(spark) as workspace:
        manifest = map_concurrently(
            spark, write_bronze, map_concurrently(spark, profile_file, target_paths)
        )
    return from_records(spark, manifest, _MANIFEST_SCHEMA)
