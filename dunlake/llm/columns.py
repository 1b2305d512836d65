"""Shared column expressions for text and URLs."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Capture groups: host, path and query.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), func)[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def has_words(text: Column | str) -> Column:
    return null_to_empty(text).rlike(_WORD_PATTERN)


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing A-Z. Empty if `://` is missing."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string (after the path, up to `#`), including the leading `?`."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 3)
