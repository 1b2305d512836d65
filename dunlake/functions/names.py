"""Normalize column names to lowercase or snake case, and quote names containing dots or spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def lower_name(name: str) -> str:
    """Strip and lowercase a name, preserving internal spaces, accents and punctuation."""
    return name.strip().lower()


def snake_name(name: str) -> str:
    """Apply `lower_name` and replace each space with an underscore."""
    return lower_name(name).replace(" ", "_")


def lower_names(names: Column) -> Column:
    """Apply the `lower_name` normalization to a column of names."""
    return F.lower(F.regexp_replace(names, r"(?U)\A\s+|\s+\z", ""))


def snake_names(names: Column) -> Column:
    """Apply the `snake_name` normalization to a column of names."""
    return F.translate(lower_names(names), " ", "_")
