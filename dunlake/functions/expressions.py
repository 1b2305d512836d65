"""Helpers that reduce the cost of building and executing query plans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown. Use as a top-level `select` or `withColumn` column.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in the
    filter. Emitting the value from a generator prevents this pushdown and the repeated evaluation it causes.
    """
    return F.explode(F.array(expr))


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles, avoiding the per-element JVM call that `lit` would make."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
