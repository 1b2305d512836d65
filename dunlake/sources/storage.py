"""File metadata operations using the Hadoop FileSystem API, so they support any URI that Spark can read.

Spark's file sources skip empty files and cannot create marker files, hence this one use of the JVM gateway.
Except for `copy`, these operations do not transfer table data.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ListingEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str
    is_folder: bool


class FileFingerprint(NamedTuple):
    """Metadata used to detect changes to a file without reading its contents."""

    path: str
    size: int
    modified: int


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a URI."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to its fully qualified URI."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise `FileNotFoundError` listing all missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def list_folder(spark: SparkSession, folder: str) -> list[ListingEntry]:
    """Return a folder's direct children sorted by name, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    entries = []
    for status in fs.listStatus(fs_path):
        name = status.getPath().getName()
        entries.append(
            ListingEntry(name, f"{folder.rstrip('/')}/{name}", status.isDirectory())
        )
    return sorted(entries)


def get_file_fingerprints(spark: SparkSession, path: str) -> set[FileFingerprint]:
    """Fingerprint a file, or all files under a folder recursively. Return an empty set if the path does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    fingerprints = set()
    for status in fs.listStatus(fs_path) if fs.exists(fs_path) else ():
        entry_path = status.getPath().toString()
        if status.isDirectory():
            fingerprints |= get_file_fingerprints(spark, entry_path)
        else:
            fingerprints.add(
                FileFingerprint(
                    entry_path, status.getLen(), status.getModificationTime()
                )
            )
    return fingerprints


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, overwriting any existing one."""
    fs, fs_path = hadoop_path(spark, path)
    fs.create(fs_path, True).close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder through the driver. Use only for inputs that Spark cannot read in place."""
    copy_args = (*hadoop_path(spark, source), *hadoop_path(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file into an existing folder on the same file system."""
    fs, source_path = hadoop_path(spark, source)
    if not fs.rename(source_path, hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would take `metas [2025].csv` for a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
