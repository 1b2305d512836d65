"""Pre-ingestion checks for an archived delivery of CSV files.

The archive consists of two tables: `archivos_csv` holds each file's path (`ruta`) and header line (`cabecera`),
and `lineas_csv` holds all other lines. Each check covers all files in one query.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dunlake.functions.cells import (
    infer_column_type,
    is_blank,
    null_if_missing,
    read_amount,
    read_id,
    split_cells,
    unquote,
)
from dunlake.functions.expressions import with_pushdown_barrier
from dunlake.functions.money import or_zero
from dunlake.functions.names import lower_names, snake_names
from dunlake.functions.text import concat_matching_names
from dunlake.sources.portfolio import ParquetExtracts
from dunlake.sources.records import from_records
from dunlake.tables import (
    ARCHIVED_FILES,
    ARCHIVED_LINES,
    DOUBLE,
    LONG,
    TYPED_TABLES,
    TableSpec,
)

_RAW_FILE_PATTERN = r"\Araw/([^/]*)\.csv\z"
_NUMERIC_PARSERS = {LONG: read_id, DOUBLE: read_amount}


def bronze_file_path(table: TableSpec) -> str:
    """Return the path of a typed extract within a delivery."""
    return f"bronze/{table.name}.csv"


def parse_header_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per header cell: `ruta`, the 1-based `column_index` and the unquoted `raw_name`."""
    header = F.col("cabecera")
    cells_df = files_df.filter(~is_blank(header)).select(
        "ruta", F.posexplode(split_cells(header))
    )
    return cells_df.select(
        "ruta",
        (F.col("pos") + 1).alias("column_index"),
        unquote(F.col("col")).alias("raw_name"),
    )


def compare_headers(files_df: DataFrame) -> DataFrame:
    """Return each CSV header cell in lowercase and snake_case and, for typed extracts, its declared column name."""
    declared_columns = [
        (bronze_file_path(t), index, name)
        for t in TYPED_TABLES
        for index, name in enumerate(t.columns, start=1)
    ]
    declared_df = from_records(
        files_df.sparkSession,
        declared_columns,
        "ruta string, column_index int, declared_name string",
    )
    raw_name = F.col("raw_name")
    is_typed = _is_typed_extract()
    return (
        parse_header_cells(files_df.filter(F.col("ruta").endswith(".csv")))
        .withColumns(
            {"lower_name": lower_names(raw_name), "snake_name": snake_names(raw_name)}
        )
        .join(F.broadcast(declared_df), ["ruta", "column_index"], "left")
        .withColumn(
            "as_declared",
            F.when(is_typed, F.col("snake_name").eqNullSafe(F.col("declared_name"))),
        )
    )


def normalize_csv_headers(spark: SparkSession, archive: str) -> DataFrame:
    """Normalize the delivered column names and flag headers that differ from the declared schema."""
    return compare_headers(ParquetExtracts(spark, archive).raw(ARCHIVED_FILES))


def infer_schemas(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the name, inferred type and null count of each column in the `raw/*.csv` files that have records."""
    raw_files_df = files_df.filter(F.col("ruta").rlike(_RAW_FILE_PATTERN))
    records_df = lines_df.filter(
        F.col("ruta").startswith("raw/") & ~is_blank(F.col("linea"))
    )

    value = F.col("value")
    column_stats_df = (
        records_df.select("ruta", F.posexplode(split_cells(F.col("linea"))))
        .withColumn("cell", unquote(F.col("col")))
        .select(
            "ruta",
            (F.col("pos") + 1).alias("column_index"),
            null_if_missing(F.col("cell")).alias("value"),
        )
        .groupBy("ruta", "column_index")
        .agg(
            infer_column_type(value).alias("data_type"),
            F.count(value).alias("filled_cells"),
        )
    )
    record_counts_df = records_df.groupBy("ruta").agg(F.count("*").alias("num_records"))
    headers_df = parse_header_cells(raw_files_df).join(record_counts_df, "ruta")
    return headers_df.join(column_stats_df, ["ruta", "column_index"], "left").select(
        F.regexp_extract("ruta", _RAW_FILE_PATTERN, 1).alias("table_name"),
        "column_index",
        F.col("raw_name").alias("column_name"),
        F.coalesce("data_type", F.lit("double")).alias("data_type"),
        (F.col("num_records") - or_zero("filled_cells")).alias("null_cells"),
    )


def infer_csv_schemas(spark: SparkSession, archive: str) -> DataFrame:
    """Preview the schemas that ingestion would infer for the raw files of a delivery."""
    tables = ParquetExtracts(spark, archive)
    return infer_schemas(tables.raw(ARCHIVED_FILES), tables.raw(ARCHIVED_LINES))


def malformed_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the typed extract lines that the CSV reader would pad, truncate or partly null out, with diagnostics."""
    # Safe to broadcast: there is at most one path per typed table.
    delivered_paths_df = F.broadcast(
        files_df.filter(_is_typed_extract()).select("ruta").distinct()
    )
    records_df = lines_df.filter(_is_typed_extract() & ~is_blank(F.col("linea"))).join(
        delivered_paths_df, "ruta", "semi"
    )

    # Most tables have numeric columns at the same positions, so they share the parse checks.
    numeric_checks = {
        _check_column_name(*column_spec): column_spec
        for table in TYPED_TABLES
        for column_spec in _get_numeric_columns(table).values()
    }
    diagnostics = F.coalesce(
        *[
            F.when(F.col("ruta") == bronze_file_path(table), _diagnose_line(table))
            for table in TYPED_TABLES
        ]
    )
    return (
        records_df.withColumn("cells", split_cells(F.col("linea")))
        .withColumn("num_cells", F.array_size("cells"))
        .withColumns(
            {
                name: _is_parseable(*column_spec)
                for name, column_spec in numeric_checks.items()
            }
        )
        .withColumn("verdict", with_pushdown_barrier(diagnostics))
        .select("linea_id", "ruta", "linea", "num_cells", "verdict.*")
        .filter((F.col("shape") != "ok") | (F.col("bad_columns") != ""))
    )


def _is_typed_extract() -> Column:
    return F.col("ruta").isin([bronze_file_path(table) for table in TYPED_TABLES])


def _get_numeric_columns(table: TableSpec) -> dict[str, tuple[int, DataType]]:
    """Map each numeric column to its position in a line and its data type."""
    return {
        f.name: (position, f.dataType)
        for position, f in enumerate(table.schema)
        if f.dataType in _NUMERIC_PARSERS
    }


def _check_column_name(position: int, data_type: DataType) -> str:
    return f"{data_type.simpleString()}_at_{position}"


def _is_parseable(position: int, data_type: DataType) -> Column:
    """Return whether `cells[position]` parses as `data_type`, or null if the cell is empty or missing."""
    text = unquote(F.get("cells", position))
    return F.when(text != "", _NUMERIC_PARSERS[data_type](text).isNotNull())


def _diagnose_line(table: TableSpec) -> Column:
    """Build the diagnostics struct for a line of `table` from `num_cells` and the numeric parse checks."""
    parse_checks = {
        name: F.col(_check_column_name(*column_spec))
        for name, column_spec in _get_numeric_columns(table).items()
    }
    cell_count_diff = F.col("num_cells") - len(table.columns)
    return F.struct(
        F.when(cell_count_diff < 0, "short")
        .when(cell_count_diff > 0, "long")
        .otherwise("ok")
        .alias("shape"),
        concat_matching_names(
            {name: ~is_parseable for name, is_parseable in parse_checks.items()}
        ).alias("bad_columns"),
        reduce(and_, [parse_checks[key] for key in table.required])
        .eqNullSafe(True)
        .alias("reaches_silver"),
    )
