"""Parse the date formats found in source extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_YEAR_FIRST_PATTERN = r"\A\s*(?!0000)\d{4}(?!\d)"


def _is_slash_date(text: Column) -> Column:
    return text.rlike(_SLASH_DATE_PATTERN)


def _day_first_to_iso(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))


def _month_first_to_iso(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))


def _can_be_day_first(text: Column) -> Column:
    return text.substr(4, 2) <= "12"


def parse_date(text: Column) -> Column:
    """Parse a date as dd/MM/yyyy, MM/dd/yyyy or yyyy[-M[-d[ time]]], in that order of precedence, or return null.

    Trying each format in turn costs a Java exception per failed attempt. Instead, the format is detected from
    the string's pattern and validated with a single cast. The most common format has a fast path that avoids
    regex matching. Years 0001 to 9999 are supported.
    """
    has_iso_prefix = (F.instr(text, "-") == 5) & (text >= "1")
    reordered = F.when(_can_be_day_first(text), _day_first_to_iso(text)).otherwise(
        _month_first_to_iso(text)
    )
    iso = (
        F.when(has_iso_prefix, text)
        .when(_is_slash_date(text), reordered)
        .when(text.rlike(_YEAR_FIRST_PATTERN), text)
    )
    return iso.try_cast("date")


def date_reading(text: Column) -> Column:
    """Classify how `parse_date` interprets a string: day_first, month_first, iso, unreadable or missing."""
    return (
        F.when(text.isNull(), "missing")
        .when(parse_date(text).isNull(), "unreadable")
        .when(~_is_slash_date(text), "iso")
        .when(_can_be_day_first(text), "day_first")
        .otherwise("month_first")
    )


def is_ambiguous_date(text: Column) -> Column:
    """Check whether day-first and month-first parsing both succeed but produce different dates."""
    dates_differ = _day_first_to_iso(text).try_cast("date") != _month_first_to_iso(
        text
    ).try_cast("date")
    return F.coalesce(_is_slash_date(text) & dates_differ, F.lit(False))
