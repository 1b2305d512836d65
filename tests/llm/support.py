"""Synthetic corpus data and plain Python reference implementations of the set operations."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.sources.records import from_records
from tests.support import final_plan

# Column names that the operators use internally.
CLASHING_NAMES = "row size count block band component hash item score rank host end shard times a.b".split()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words that do not overlap with those of other seeds."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(48):x}" for _ in range(count)]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    return from_records(spark, rows, schema).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )


def word_ngrams(words: Sequence[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}


def open_corpus_database(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "embeddings", "labels"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", final_plan(df))
