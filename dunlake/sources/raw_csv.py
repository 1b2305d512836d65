"""Discovery, schema inference and reading of CSV files with no declared schema.

Spark's built-in inference supports only one null marker, narrows small ids to 32 bits and parses some date
formats as timestamps. Instead, cells are read as strings and types are inferred in one aggregation over the whole file.

Files are read line by line, with one task per block, unless a quoted cell spans lines. That requires
multiline mode, which is not splittable and uses one task per file or part file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dunlake.functions.cells import (
    ends_inside_quotes,
    infer_column_type,
    null_if_missing,
    split_cells,
)
from dunlake.functions.names import lower_name
from dunlake.sources import storage
from dunlake.sources.typed_csv import CSV_DIALECT

_SUFFIX = ".csv"
_CORRUPT_RECORD_COLUMN = "ragged_line"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_MULTILINE_OPTIONS = {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}


class UnreadableCsvError(ValueError):
    """Raised when a CSV file cannot be read without data loss."""


class RawFile(NamedTuple):
    table_name: str
    path: str


class InferredColumn(NamedTuple):
    name: str
    data_type: str
    null_cells: int


@dataclass(frozen=True)
class CsvProfile:
    """Inferred schema and statistics from a full scan of a CSV file."""

    columns: tuple[InferredColumn, ...]
    num_rows: int
    multi_line: bool = False

    @property
    def null_cells(self) -> int:
        return sum(column.null_cells for column in self.columns)

    def with_text_columns(self, names: Collection[str]) -> CsvProfile:
        """Return a copy with the given columns typed as strings. Name matching ignores case and surrounding spaces."""
        text_column_names = set(map(lower_name, names))
        columns = [
            (
                c._replace(data_type="string")
                if lower_name(c.name) in text_column_names
                else c
            )
            for c in self.columns
        ]
        return replace(self, columns=tuple(columns))


def find_raw_files(spark: SparkSession, folder: str) -> list[RawFile]:
    """List the files directly under `folder` with a `.csv` extension (case-sensitive).

    Subfolders are ignored, except for multi-part extracts in the Spark/Hadoop output layout:
    `<table>.csv/part-*`, with a header in each part file.
    """
    return [
        RawFile(entry.name.removesuffix(_SUFFIX), entry.path)
        for entry in storage.list_folder(spark, folder)
        if entry.name.endswith(_SUFFIX)
        and (not entry.is_folder or _has_only_part_files(spark, entry.path))
    ]


def profile_csv(
    spark: SparkSession, path: str, **csv_options: str | bool
) -> CsvProfile:
    """Read a file's column names from its header and infer their types from all records.

    Raises:
        FileNotFoundError: If `path` does not exist.
        UnreadableCsvError: If a line has more cells than the header, a quote is unclosed, a column name is empty
            or duplicated, the text cannot be decoded, or Spark would skip the file as hidden.
    """
    storage.require_paths(spark, path)
    if is_hidden(path.rstrip("/").rpartition("/")[2]):
        raise UnreadableCsvError(
            f"Spark does not read names that start with '_' or '.': ingest or rename {path}"
        )
    multi_line = bool(csv_options.get("multiLine")) or _has_multiline_cells(spark, path)
    csv_options |= _MULTILINE_OPTIONS if multi_line else {}
    try:
        names = _read_header_names(spark, path, csv_options)
        summaries = (
            _summarize_columns(*_read_cells(spark, path, len(names), csv_options))
            if names
            else []
        )
    except (Py4JJavaError, PySparkException) as error:
        if "Unescaped quote" not in str(error):
            raise
        raise UnreadableCsvError(
            f"{path} has a quote that is not closed at the end of its cell"
        ) from error

    if not summaries:
        return CsvProfile(tuple(InferredColumn(name, "double", 0) for name in names), 0)
    if summaries[0].long_lines:
        raise UnreadableCsvError(
            f"{path} has {summaries[0].long_lines} lines with more cells than its header"
        )
    if _REPLACEMENT_CHAR in "".join(names) or any(
        summary.undecoded for summary in summaries
    ):
        _require_utf8(spark, path)
    columns = [
        InferredColumn(name, summary.data_type, summary.null_cells)
        for name, summary in zip(names, summaries)
    ]
    return CsvProfile(tuple(columns), summaries[0].num_rows, multi_line)


def read_raw_csv(
    spark: SparkSession,
    path: str,
    profile: CsvProfile | None = None,
    **csv_options: str | bool,
) -> DataFrame:
    """Read a CSV file with its header names and inferred types. Null markers become null; no other cleaning is applied.

    `csv_options` override the dialect and must match the options used to build `profile`.
    """
    profile = profile or profile_csv(spark, path, **csv_options)
    csv_options |= _MULTILINE_OPTIONS if profile.multi_line else {}
    df, cells = _read_cells(spark, path, len(profile.columns), csv_options)
    exprs = [
        null_if_missing(cell).cast(column.data_type)
        for cell, column in zip(cells, profile.columns)
    ]
    return df.select(
        *[expr.alias(column.name) for expr, column in zip(exprs, profile.columns)]
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name as hidden."""
    return name.startswith(("_", "."))


def _has_multiline_cells(spark: SparkSession, path: str) -> bool:
    line = F.col("value")
    quotes_per_line = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines = spark.read.text(storage.escape_glob(path))
    has_open_quote, num_quotes = lines.agg(
        F.bool_or(ends_inside_quotes(line)), F.sum(quotes_per_line)
    ).first()
    if has_open_quote and num_quotes % 2:
        raise UnreadableCsvError(f"{path} has a quote that is never closed")
    return bool(has_open_quote)


def _read_header_names(spark: SparkSession, path: str, csv_options: dict) -> list[str]:
    """Read the header names verbatim. Spark's header handling would rename empty and duplicate ones."""
    header_row = (
        spark.read.options(**CSV_DIALECT | csv_options)
        .csv(storage.escape_glob(path), header=False)
        .first()
    )
    names = [name or "" for name in header_row or ()]
    name_counts = Counter(name.lower() for name in names)
    if invalid_names := [
        name for name in names if not name or name_counts[name.lower()] > 1
    ]:
        raise UnreadableCsvError(
            f"{path} has column names that are empty, or equal but for their case: {invalid_names}"
        )
    return names


def _read_cells(
    spark: SparkSession, path: str, num_columns: int, csv_options: dict
) -> tuple[DataFrame, list[Column]]:
    """Read records into positional string columns, plus a corrupt record column for lines with the wrong cell count."""
    names = [f"cell_{index}" for index in range(num_columns)]
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*names, _CORRUPT_RECORD_COLUMN)]
    )
    reader = spark.read.schema(string_schema).options(**CSV_DIALECT | csv_options)
    df = reader.csv(
        storage.escape_glob(path), columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    if csv_options.get("multiLine"):
        # Drop whitespace-only lines, which multiline mode parses as records with too few cells.
        df = df.filter(
            F.col(_CORRUPT_RECORD_COLUMN).isNull()
            | F.col(_CORRUPT_RECORD_COLUMN).rlike(r"\S")
        )
    return df, [F.col(name) for name in names]


def _summarize_columns(df: DataFrame, cells: list[Column]) -> list[Row]:
    """Return one summary row per column, in order. Grouping by position keeps the plan the same for any column count."""
    has_extra_cells = F.array_size(split_cells(F.col(_CORRUPT_RECORD_COLUMN))) > len(
        cells
    )
    value = F.col("value")
    summaries = (
        df.withColumn("is_long", has_extra_cells)
        .select("is_long", F.posexplode(F.array(*cells)).alias("place", "cell"))
        .withColumn("value", null_if_missing(F.col("cell")))
        .groupBy("place")
        .agg(
            infer_column_type(value).alias("data_type"),
            F.count("*").alias("num_rows"),
            F.count_if(value.isNull()).alias("null_cells"),
            F.count_if("is_long").alias("long_lines"),
            F.bool_or(value.contains(_REPLACEMENT_CHAR)).alias("undecoded"),
        )
    )
    return sorted(summaries.collect(), key=lambda summary: summary.place)


def _require_utf8(spark: SparkSession, path: str) -> None:
    """Raise on invalid UTF-8. Spark silently replaces undecodable bytes, which would corrupt accented characters."""
    if (
        not spark.read.text(storage.escape_glob(path))
        .filter(~F.is_valid_utf8("value"))
        .isEmpty()
    ):
        raise UnreadableCsvError(f"{path} is not UTF-8; name its encoding")


def _has_only_part_files(spark: SparkSession, folder: str) -> bool:
    visible_entries = [
        entry
        for entry in storage.list_folder(spark, folder)
        if not is_hidden(entry.name)
    ]
    return bool(visible_entries) and all(
        entry.name.startswith("part-") and not entry.is_folder
        for entry in visible_entries
    )
