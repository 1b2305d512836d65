"""Data profiling: value distributions and the effect of cleaning on raw values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField

from dunlake.functions.dates import date_reading, is_ambiguous_date, parse_date
from dunlake.functions.money import or_zero
from dunlake.functions.names import quoted
from dunlake.functions.text import normalize_code
from dunlake.operators.combine import union_by_name
from dunlake.sources.portfolio import open_portfolio
from dunlake.sources.records import from_records
from dunlake.tables import TYPED_TABLES


def parse_date_multi(spark: SparkSession, source: str) -> DataFrame:
    """Profile each distinct date string in the extracts: how it is parsed, whether it is ambiguous, and its count."""
    tables = open_portfolio(spark, source)
    raw_date_dfs = [
        tables.raw(table).select(
            F.lit(table.name).alias("table_name"), F.col(table.date).alias("raw_text")
        )
        for table in TYPED_TABLES
        if table.date
    ]
    raw_text = F.col("raw_text")
    return (
        union_by_name(*raw_date_dfs)
        .groupBy("table_name", "raw_text")
        .agg(
            parse_date(raw_text).alias("parsed_date"),
            date_reading(raw_text).alias("reading"),
            is_ambiguous_date(raw_text).alias("ambiguous"),
            F.count("*").alias("num_rows"),
        )
    )


def normalize_code_census(spark: SparkSession, source: str) -> DataFrame:
    """List each raw status, outcome, channel and category value with its normalized code and row counts for both.

    This exposes variants that normalization does not merge, such as a missing accent or a leading tab.
    """
    tables = open_portfolio(spark, source)
    raw_code_dfs = [
        tables.raw(table).unpivot([], list(table.codes), "column_name", "raw_text")
        for table in TYPED_TABLES
        if table.codes
    ]
    return (
        union_by_name(*raw_code_dfs)
        .groupBy("column_name", "raw_text")
        .agg(
            normalize_code(F.col("raw_text")).alias("code"),
            F.count("*").alias("num_rows"),
        )
        .withColumn(
            "code_rows",
            F.sum("num_rows").over(Window.partitionBy("column_name", "code")),
        )
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and top value frequency of every column.

    Each table is scanned once, regardless of how many columns it has.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    column_indexes = {column: index for index, column in enumerate(columns)}
    cell_dfs = [
        df.select(
            F.inline(
                F.array(
                    *[
                        _encode_cell(column_indexes[name, field.name], field)
                        for field in df.schema
                    ]
                )
            )
        )
        for name, df in tables.items()
    ]

    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    frequency = F.col("count")
    metrics = {
        "num_rows": F.sum(frequency),
        "null_rows": F.sum(F.when(~is_not_null, frequency)),
        "distinct_values": F.count_if(is_not_null),
        "top_value_rows": F.max(F.when(is_not_null, frequency)),
    }
    value_counts_df = (
        union_by_name(*cell_dfs).groupBy("column_no", "number", "text").count()
    )
    profiles_df = value_counts_df.groupBy("column_no").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )

    # There is at most one profile row per column, and none for the columns of an empty table.
    records = [(index, *column) for column, index in column_indexes.items()]
    column_names_df = from_records(
        spark, records, "column_no int, table_name string, column_name string"
    )
    return column_names_df.join(F.broadcast(profiles_df), "column_no", "left").select(
        "table_name", "column_name", *[or_zero(name).alias(name) for name in metrics]
    )


def _encode_cell(column_index: int, field: StructField) -> Column:
    """Encode a value as a struct common to all columns. Ids and dates stay numeric, which is cheaper than strings."""
    value = F.col(quoted(field.name))
    numeric_value = F.lit(None)
    text_value = F.lit(None)
    if isinstance(field.dataType, LongType):
        numeric_value = value
    elif isinstance(field.dataType, DateType):
        numeric_value = F.unix_date(value)
    elif isinstance(field.dataType, DoubleType):
        text_value = F.when(value == 0, 0.0).otherwise(value)
    else:
        text_value = value
    return F.struct(
        F.lit(column_index).alias("column_no"),
        numeric_value.cast("long").alias("number"),
        text_value.cast("string").alias("text"),
    )


def profile_silver_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the six Silver tables to detect empty, constant and skewed columns."""
    tables = open_portfolio(spark, source)
    return profile_columns(
        spark, {table.name: tables.silver(table) for table in TYPED_TABLES}
    )
