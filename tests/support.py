"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dunlake.tables import (
    ARCHIVED_FILES,
    ARCHIVED_LINES,
    CALENDARIO,
    GESTORES,
    TYPED_TABLES,
    TableSpec,
)

ALL_TABLES = (*TYPED_TABLES, GESTORES, CALENDARIO, ARCHIVED_FILES, ARCHIVED_LINES)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def write_parquet(path: Path, table: TableSpec, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_extracts(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write one Parquet extract per table to a folder. Omitted tables are written empty."""
    for table in ALL_TABLES:
        write_parquet(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, ())
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each extract in the folder."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two results have the same rows, ignoring order and floating-point summation error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = connection.sql(statement)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(actual, expected.fetchall())
