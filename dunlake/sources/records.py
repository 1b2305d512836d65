"""Small DataFrames built from run metadata, such as one record for each table written."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from records and a DDL schema string.

    Converting via Arrow produces a local relation of known size, which needs no Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
