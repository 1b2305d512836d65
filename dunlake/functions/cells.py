"""CSV line splitting and cell parsing, shared by the file readers and delivery checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched against the entire cell.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "#N/A N/A",
)

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_CELL_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# Bit flags for the value types a column can contain.
_INTEGERS = 1
_DECIMALS = 2
_BOOLEANS = 4
_TEXTS = 8


def split_cells(line: Column) -> Column:
    """Split a line into raw cells on commas outside double quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the last cell of a line has an unclosed quote."""
    open_quote_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    return line.contains('"') & line.rlike(
        rf'\A\uFEFF?+(?:(?:{open_quote_pattern}"|(?!"))[^,]*+,)*+{open_quote_pattern}\z'
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape any doubled quotes inside them."""
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"') & cell.endswith('"') & (cell != '"'), unescaped
    ).otherwise(cell)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs. Such lines are not records."""
    return line.rlike(r"\A[ \t]*+\z")


def null_if_missing(cell: Column) -> Column:
    """Replace empty cells and null markers with null."""
    return F.when(~cell.isin("", *NULL_MARKERS), cell)


def read_id(cell: Column) -> Column:
    """Parse a signed 64-bit integer, or return null. Like Spark's CSV reader, this rejects `7.0` and ` 7`."""
    return F.when(cell.rlike(rf"\A{_INTEGER}\z"), cell).try_cast("bigint")


def read_amount(cell: Column) -> Column:
    """Parse a decimal (exponent and surrounding spaces allowed), NaN, Inf or -Inf as a double, or return null."""
    return F.when(cell.rlike(rf"\A(?: *+{_DECIMAL} *+|NaN|-?Inf)\z"), cell).try_cast(
        "double"
    )


def infer_column_type(cell: Column) -> Column:
    """Return an aggregate that infers the narrowest type for all non-null cells: bigint, double, boolean or string.

    Dates are inferred as string, and a column with no values as double.
    """
    # Use cheap checks first so that only one regex is evaluated per cell.
    is_boolean = (F.octet_length(cell) <= 5) & F.lower(cell).isin("true", "false")
    is_integer = (
        ~(cell.contains(".") | cell.contains("e") | cell.contains("E"))
        & cell.try_cast("bigint").isNotNull()
    )
    type_mask = F.bit_or(
        F.when(cell.isNull(), 0)
        .when(
            ~cell.rlike(rf"\A *+{_DECIMAL} *+\z"),
            F.when(is_boolean, _BOOLEANS).otherwise(_TEXTS),
        )
        .when(is_integer, _INTEGERS)
        .otherwise(_DECIMALS)
    )
    return (
        F.when(type_mask == _INTEGERS, "bigint")
        .when(type_mask == _BOOLEANS, "boolean")
        .when(type_mask > _BOOLEANS, "string")
        .otherwise("double")
    )
