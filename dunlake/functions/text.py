"""String normalization for codes, labels and identifiers."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The highest code point that decomposes to an ASCII letter (the Angstrom sign).
_LAST_ACCENTED_LETTER = 0x212B


def trim_text(text: Column) -> Column:
    """Trim leading and trailing spaces. Tabs are preserved, and blank strings become empty rather than null."""
    return F.trim(text)


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a status, outcome, channel or category, preserving accents and internal spaces."""
    return F.upper(trim_text(text))


def extract_digits(text: Column) -> Column:
    """Extract the digits 0-9 from a national ID or phone number, preserving leading zeros."""
    return F.regexp_replace(text, "[^0-9]+", "")


def fold_text(text: Column) -> Column:
    """Normalize text for fuzzy matching: strip accents, uppercase, and collapse non-alphanumeric runs to a space."""
    unaccented = F.regexp_replace(
        F.translate(text, *_build_accent_mapping()), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(F.upper(unaccented), "[^A-Z0-9]+", " "))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return `translate` arguments mapping accented Latin letters to their NFD base letters, as Spark lacks NFD."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(_LAST_ACCENTED_LETTER + 1))
    }
    accent_map = {
        char: base
        for char, base in base_chars.items()
        if base != char and base.upper().isascii()
    }
    return "".join(accent_map), "".join(accent_map.values())


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
