"""Parquet table I/O, with audit metrics collected on write."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunlake.functions.names import quoted
from dunlake.sources import storage

log = logging.getLogger(__name__)

_BEGUN, _FINISHED = "_BEGUN", "_SUCCESS"


class IncompleteWriteError(RuntimeError):
    """Raised when a table is still being written or its last write failed."""


@dataclass(frozen=True)
class TableAudit:
    """Audit metrics collected during a table write.

    Attributes:
        null_keys: Null count for each audited key column.
        null_key_rows: Number of rows in which any audited key is null.
        amount_total: Control total of the amount column, or None if there are no amounts.
    """

    num_rows: int
    num_columns: int
    null_keys: dict[str, int]
    null_key_rows: int
    amount_total: float | None


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing `schema` skips the Spark job that infers it from a file footer."""
    storage.require_paths(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(storage.escape_glob(path))


@contextmanager
def rewriting(spark: SparkSession, path: str) -> Iterator[None]:
    """Mark a lake table as incomplete until the overwrite inside the block succeeds.

    A failed overwrite leaves an empty or partial folder, which would otherwise be read as a valid table with
    missing rows. The overwrite itself deletes the `_BEGUN` marker.
    """
    storage.create_marker(spark, f"{path}/{_BEGUN}")
    yield
    storage.create_marker(spark, f"{path}/{_FINISHED}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/{_FINISHED}") and not storage.exists(
        spark, f"{path}/{_BEGUN}"
    )


def require_complete_write(spark: SparkSession, path: str) -> str:
    """Check that the last write to a lake table succeeded, and return its path."""
    storage.require_paths(spark, path)
    if not is_write_complete(spark, path):
        raise IncompleteWriteError(
            f"The last write of {path} has not finished. If it failed, run its job again."
        )
    return path


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame backed by the written files."""
    rows.write.parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_with_audit(
    rows: DataFrame,
    path: str,
    key_columns: Sequence[str] = (),
    amount_column: str | None = None,
) -> TableAudit:
    """Overwrite a table, log its size and null key counts, and return the audit. Null keys only log a warning.

    Metrics are observed during the write, so they need no extra scan. Key columns missing from the table
    are ignored.
    """
    null_conditions = {
        key: F.col(quoted(key)).isNull() for key in key_columns if key in rows.columns
    }
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("num_rows"),
        F.count_if(reduce(or_, null_conditions.values(), F.lit(False))).alias(
            "null_key_rows"
        ),
        F.sum(
            F.col(quoted(amount_column))
            if amount_column
            else F.lit(None).cast("double")
        ).alias("amount_total"),
        *[
            F.count_if(condition).alias(f"null {key}")
            for key, condition in null_conditions.items()
        ],
    )
    with rewriting(rows.sparkSession, path):
        observed_df.write.parquet(path, mode="overwrite")

    metrics = observation.get
    null_counts = {key: metrics[f"null {key}"] for key in null_conditions}
    audit = TableAudit(
        metrics["num_rows"],
        len(rows.columns),
        null_counts,
        metrics["null_key_rows"],
        metrics["amount_total"],
    )
    log.info(
        "Wrote %s: %d rows, %d columns, null keys %s",
        path,
        audit.num_rows,
        audit.num_columns,
        null_counts,
    )
    for key, count in null_counts.items():
        if count:
            log.warning("%s has %d rows with a null %s", path, count, key)
    return audit
