"""Readers for CSV extracts with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dunlake.functions.cells import read_amount
from dunlake.sources import storage
from dunlake.tables import TEXT, TableSpec

# RFC 4180: one header line, and quotes inside a quoted cell are escaped by doubling.
CSV_DIALECT = {"header": True, "escape": '"'}


def load_typed_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: TableSpec,
    **csv_options: str | bool,
) -> DataFrame:
    """Load CSV with a table's declared schema, using a batch or streaming reader. `csv_options` override the dialect.

    Columns are matched by position, so header names are ignored. Malformed values become null without dropping the row.
    Short lines are padded with nulls, extra cells are ignored and blank lines are skipped.
    """
    # Read amounts as strings first, since Spark's parser would accept Java literals such as `12d`.
    reader = reader.schema(table.schema_with(table.amount, TEXT)).options(
        **CSV_DIALECT | csv_options
    )
    df = reader.csv(storage.escape_glob(path), mode="PERMISSIVE")
    return (
        df.withColumn(table.amount, read_amount(F.col(table.amount)))
        if table.amount
        else df
    )


def read_typed_csv(
    spark: SparkSession, path: str, table: TableSpec, **csv_options: str | bool
) -> DataFrame:
    """Read an extract from a single file or a folder of part files, keeping every record.

    Raises:
        FileNotFoundError: If `path` does not exist.
    """
    storage.require_paths(spark, path)
    return load_typed_csv(spark.read, path, table, **csv_options)
